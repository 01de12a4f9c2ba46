"""Named queries for ingesting uploads into the data lake and publishing their events."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.detectors.stand_in import stand_in_detector
from roadflow.functions.times import to_calendar_date
from roadflow.jobs import end_to_end, ingest, repairs
from roadflow.operators import uploads
from roadflow.operators.counting import make_counter_with_fallback
from roadflow.operators.events import EVENT_FIELDS, get_valid_events
from roadflow.operators.lake import ADDRESS_COLUMNS, get_object_sizes
from roadflow.plans.common import LOAD_TIME, create_feed, create_stream_run
from roadflow.sources.inputs import Tables, stream_parquet
from roadflow.sources.lake import Landing
from roadflow.sources.scratch import scratch_path
from roadflow.streaming.replay import replay


def _stream_upload_requests(tables: Tables) -> DataFrame:
    return stream_parquet(
        tables.spark, tables.path("upload_requests"), schemas.UPLOAD_REQUESTS
    )


def ingest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all upload requests and return the event published for each."""
    landing = Landing.under(spark, scratch_path(spark, "landing"))
    ingest.ingest_uploads(
        _stream_upload_requests(Tables(spark, folder)),
        landing,
        create_stream_run(spark),
    )
    return get_valid_events(landing.queue.read()).selectExpr(
        "delivery_seq request_id", *EVENT_FIELDS
    )


def stream_ingest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest uploads across stream restarts, then count stored objects and published events."""
    landing = Landing.under(spark, scratch_path(spark, "landing"))
    source = create_feed(
        Tables(spark, folder).upload_requests, F.col("request_id"), instalments=3
    )
    replay(
        partial(ingest.ingest_uploads, landing=landing, run=create_stream_run(spark)),
        source,
    )
    return (
        get_valid_events(landing.queue.read())
        .join(get_object_sizes(landing.lake.read(), "size"), ADDRESS_COLUMNS, "full")
        .groupBy(
            to_calendar_date("upload_time").alias("upload_date"), "camera_id", "source"
        )
        .agg(
            F.count("size").alias("stored_objects"),
            F.count("event_id").alias("published_events"),
            F.sum("size").alias("stored_bytes"),
        )
    )


def upload_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return a receipt for each upload, derived from the server log."""
    tables = Tables(spark, folder)
    return uploads.upload_receipts(tables.upload_requests, tables.upload_log)


def requeue_stored_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the missing events for uploads that were stored but never queued."""
    tables = Tables(spark, folder)
    landing = Landing.under(spark, scratch_path(spark, "landing"))
    messages_df = repairs.requeue_stored_uploads(
        tables.upload_requests, tables.upload_log, landing.queue, landing.receipts
    )
    return get_valid_events(messages_df).selectExpr(
        "delivery_seq request_id", *EVENT_FIELDS
    )


def standard_frame_filenames(spark: SparkSession, folder: str) -> DataFrame:
    """Return each upload's standard filename and whether the submitted filename matches it."""
    return uploads.standard_frame_filenames(Tables(spark, folder).upload_requests)


def resent_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return frames that a camera uploaded more than once."""
    return uploads.resent_uploads(Tables(spark, folder).upload_requests)


def uploads_to_summary(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Run the full pipeline on a new lake, queue and warehouse, and return the vehicle summary."""
    tables = Tables(spark, folder)
    return end_to_end.uploads_to_summary(
        _stream_upload_requests(tables),
        tables.cameras,
        scratch_path(spark, "installation"),
        make_counter_with_fallback(stand_in_detector),
        load_time,
    )
