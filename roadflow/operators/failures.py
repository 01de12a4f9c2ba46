"""Failure causes for each pipeline stage, from image upload to vehicle counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.names import event_camera_id, request_camera_id
from roadflow.operators.keys import join_skewed_lookup

FAILURE_KEY = ("stage", "source_id", "image_id", "cause")
_FAILURE_COLUMNS = (*FAILURE_KEY, "camera_id", "failed_at")


def get_upload_failures(upload_log: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the failed image store and event publish attempts from the server log."""
    failed_attempts = upload_log.filter(
        "NOT succeeded AND stage IN ('store', 'publish')"
    )
    joined = join_skewed_lookup(
        failed_attempts,
        requests.select("request_id", "camera_id"),
        "request_id",
        how="left",
    )
    cause = F.coalesce("error_text", F.lit("unknown"))
    failures = joined.select(
        "stage", "request_id", "image_id", cause, request_camera_id(), "logged_at"
    )
    return failures.toDF(*_FAILURE_COLUMNS)


def get_load_failures(counted_events: DataFrame) -> DataFrame:
    """Return the counted events whose image could not be fetched or scored."""
    columns = ("delivery_seq", "image_id", "failure", "camera_id", "enqueued_at")
    return (
        counted_events.filter("failure IS NOT NULL")
        .select(F.lit("load"), *columns)
        .toDF(*_FAILURE_COLUMNS)
    )


def get_detection_failures(results: DataFrame) -> DataFrame:
    """Return the results for which an external detector reported an error."""
    columns = ("result_seq", "image_id", "error_text", event_camera_id(), "scored_at")
    return (
        results.filter("error_text IS NOT NULL")
        .select(F.lit("detect"), *columns)
        .toDF(*_FAILURE_COLUMNS)
    )


def first_occurrences(failures: DataFrame) -> DataFrame:
    """Deduplicate failures by `FAILURE_KEY`, keeping the earliest occurrence."""
    return failures.groupBy(*FAILURE_KEY).agg(
        F.min_by("camera_id", "failed_at").alias("camera_id"),
        F.min("failed_at").alias("failed_at"),
    )
