"""Transform upload requests into data lake objects, events and receipts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.domain import DEFAULT_BUCKET, DEFAULT_MIME_TYPE, DEFAULT_SOURCE
from roadflow.functions.names import (
    default_filename,
    frame_filename,
    object_key,
    object_uri,
    default_if_empty,
    request_camera_id,
    deterministic_uuid,
)
from roadflow.functions.times import format_iso_timestamp, parse_iso_time
from roadflow.operators.events import encode_event

SUCCESS = "SUCCESS"
PARTIAL_SUCCESS = "PARTIAL_SUCCESS"
FAILED = "FAILED"
RECEIPT_MESSAGES = {
    SUCCESS: "The image is stored and waits for the detector.",
    PARTIAL_SUCCESS: "The image is stored, but its event did not reach the queue.",
    FAILED: "The image could not be stored.",
}


def file_size() -> Column:
    """Return the size of `image_data` in bytes, or 0 if it is null."""
    return F.coalesce(F.octet_length("image_data"), F.lit(0)).cast("long")


def assign_ids(requests: DataFrame) -> DataFrame:
    """Add deterministic `event_id` and `image_id` columns.

    IDs are derived from `request_id` and `received_at`, not from the content: a frame that is sent
    twice counts twice, while reprocessing a request yields the same IDs.
    """
    key_cols = [F.col(name).cast("string") for name in ("request_id", "received_at")]
    return requests.withColumns(
        {
            name: deterministic_uuid(F.lit(name), *key_cols)
            for name in ("event_id", "image_id")
        }
    )


def fill_upload_defaults(requests: DataFrame) -> DataFrame:
    """Fill null or empty request fields with defaults. The input must have an `image_id` column."""
    uploaded_at = format_iso_timestamp("received_at")
    return requests.withColumns(
        {
            "filename": default_if_empty("filename", default_filename("image_id")),
            "mime_type": default_if_empty("mime_type", DEFAULT_MIME_TYPE),
            "source": default_if_empty("source", DEFAULT_SOURCE),
            "camera_id": request_camera_id(),
            "uploaded_at": uploaded_at,
            "capture_timestamp": default_if_empty("capture_timestamp", uploaded_at),
        }
    )


def _with_object_address(uploads: DataFrame, bucket: str) -> DataFrame:
    s3_key = object_key("received_at", "image_id", "filename")
    with_s3_key = uploads.withColumns({"bucket": F.lit(bucket), "s3_key": s3_key})
    return with_s3_key.withColumn("s3_uri", object_uri("bucket", "s3_key"))


def build_upload_events(requests: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Enrich each request with all twelve fields of its upload event."""
    enriched = _with_object_address(fill_upload_defaults(assign_ids(requests)), bucket)
    return enriched.withColumn("file_size_bytes", file_size())


def lake_objects(uploads: DataFrame) -> DataFrame:
    """Convert enriched uploads to data lake object rows."""
    return uploads.selectExpr(
        "s3_key",
        "bucket",
        "coalesce(image_data, X'') AS content",
        "mime_type AS content_type",
        "received_at AS stored_at",
    )


def queue_messages(uploads: DataFrame) -> DataFrame:
    """Convert enriched uploads to queue messages, using `request_id` as the sequence number."""
    return uploads.select(
        F.col("request_id").alias("delivery_seq"),
        F.col("received_at").alias("enqueued_at"),
        encode_event().alias("body"),
    )


def receipts(
    uploads: DataFrame, status: Column, cause: Column | str | None = None
) -> DataFrame:
    """Build a receipt per upload, including any error `cause`. Failures get an empty ID and URI."""
    status_messages = F.create_map(
        *[F.lit(text) for pair in RECEIPT_MESSAGES.items() for text in pair]
    )
    is_failed = F.col("status") == FAILED
    cause_text = F.when(F.col("status") != SUCCESS, F.lit(cause).cast("string"))
    return uploads.withColumn("status", status).select(
        "request_id",
        *[
            F.when(is_failed, "").otherwise(F.col(name)).alias(name)
            for name in ("image_id", "s3_uri")
        ],
        "status",
        F.concat_ws(" Cause: ", status_messages[F.col("status")], cause_text).alias(
            "message"
        ),
    )


def _join_upload_log(
    requests: DataFrame, upload_log: DataFrame, bucket: str
) -> DataFrame:
    """Enrich requests with the server-assigned `image_id`, `status` and latest error `cause`."""

    def get_latest_error(stage: str) -> Column:
        has_error_sql = (
            f"stage = '{stage}' AND NOT succeeded AND error_text IS NOT NULL"
        )
        return F.expr(
            f"max_by(error_text, if({has_error_sql}, logged_at, NULL)) AS {stage}_error"
        )

    log_summary = upload_log.groupBy("request_id").agg(
        F.expr("min(if(succeeded AND stage = 'store', image_id, NULL)) AS image_id"),
        F.expr("bool_or(succeeded AND stage = 'publish') AS published"),
        get_latest_error("store"),
        get_latest_error("publish"),
    )
    status = (
        F.when(F.isnull("image_id"), FAILED)
        .when(F.col("published"), SUCCESS)
        .otherwise(PARTIAL_SUCCESS)
    )
    cause = F.expr(
        "coalesce(nvl2(image_id, publish_error, NULL), store_error, publish_error)"
    )
    joined = fill_upload_defaults(requests.join(log_summary, "request_id", "left"))
    return _with_object_address(joined, bucket).withColumns(
        {"status": status, "cause": cause}
    )


def upload_receipts(
    requests: DataFrame, upload_log: DataFrame, bucket: str = DEFAULT_BUCKET
) -> DataFrame:
    """Build each request's receipt from the upload server's store and publish log entries."""
    return receipts(
        _join_upload_log(requests, upload_log, bucket), F.col("status"), F.col("cause")
    )


def unqueued_uploads(
    requests: DataFrame, upload_log: DataFrame, bucket: str
) -> DataFrame:
    """Return uploads that were stored but never queued, with the twelve fields of a new event."""
    with_size = assign_ids(requests).withColumn("file_size_bytes", file_size())
    with_status = _join_upload_log(
        with_size.drop("image_id", "image_data"), upload_log, bucket
    )
    return with_status.filter(F.col("status") == PARTIAL_SUCCESS)


def standard_frame_filenames(requests: DataFrame) -> DataFrame:
    """Derive the standard filename from camera and capture time, and flag uploads that match it."""
    captured_at = F.when(
        F.col("capture_timestamp") != "", parse_iso_time("capture_timestamp")
    ).otherwise(F.col("received_at"))
    with_standard_name = requests.withColumn(
        "standard_name", frame_filename(request_camera_id(), captured_at)
    )
    return with_standard_name.selectExpr(
        "request_id",
        "standard_name",
        "coalesce(filename = standard_name, false) AS is_standard",
    )


def resent_uploads(requests: DataFrame) -> DataFrame:
    """Find duplicate frame uploads, comparing SHA-256 hashes to avoid shuffling image data."""
    return (
        requests.withColumn("size", file_size())
        .filter("size > 0")
        .groupBy(
            request_camera_id().alias("camera_id"),
            F.coalesce("capture_timestamp", F.lit("")),
            F.sha2("image_data", 256),
            "size",
        )
        .agg(
            F.min("request_id").alias("first_request_id"),
            F.count("*").alias("uploads"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter("uploads > 1")
        .selectExpr(
            "first_request_id",
            "camera_id",
            "uploads",
            "first_received_at",
            "last_received_at",
            "size * (uploads - 1) AS surplus_bytes",
        )
    )
