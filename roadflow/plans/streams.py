"""Streaming views and alerts, backfilled from stored tables with a restart between batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.times import epoch_seconds
from roadflow.operators.uploads import file_size
from roadflow.plans.common import create_feed, create_stream_run, new_warehouse
from roadflow.sources.inputs import Tables
from roadflow.sources.table import Table
from roadflow.streaming import alerts, views
from roadflow.streaming.replay import ReplaySource, replay


def _run_backfill(
    spark: SparkSession, job: Callable[..., Table], *feeds: ReplaySource
) -> DataFrame:
    return replay(
        partial(job, warehouse=new_warehouse(spark), run=create_stream_run(spark)),
        *feeds
    ).read()


def _create_results_feed(spark: SparkSession, folder: str) -> ReplaySource:
    return create_feed(Tables(spark, folder).detector_results, F.col("result_seq"))


def stream_dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate queue events, keeping the first delivery of each."""
    messages = create_feed(Tables(spark, folder).queue_messages, F.col("delivery_seq"))
    return _run_backfill(spark, views.pass_first_deliveries, messages)


def stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update hourly totals per camera and vehicle type as facts arrive."""
    facts = Tables(spark, folder).facts.select(
        "captured_at", "camera_id", "vehicle_type_id", "vehicle_count"
    )
    feed = create_feed(facts, epoch_seconds("captured_at"), instalments=3)
    return _run_backfill(spark, views.track_hourly_counts, feed)


def stream_camera_status(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of each camera's latest traffic state."""
    return _run_backfill(
        spark, views.track_camera_status, _create_results_feed(spark, folder)
    )


def stream_camera_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize uploads to find the periods when each camera was online."""
    uploads = Tables(spark, folder).upload_requests.select(
        "request_id", "camera_id", "received_at", file_size().alias("uploaded_bytes")
    )
    return _run_backfill(
        spark, views.track_camera_sessions, create_feed(uploads, F.col("request_id"))
    )


def stream_congestion_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on one-hour sliding windows in which a camera averaged high congestion."""
    return _run_backfill(
        spark, alerts.watch_congestion, _create_results_feed(spark, folder)
    )


def stream_stuck_zero_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert when a camera returns its fifth consecutive zero-count result."""
    return _run_backfill(
        spark, alerts.watch_stuck_zeros, _create_results_feed(spark, folder)
    )


def stream_unqueued_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on uploads that were not published to the queue within the sender's timeout."""
    tables = Tables(spark, folder)
    requests = tables.upload_requests.select("request_id", "camera_id", "received_at")
    return _run_backfill(
        spark,
        alerts.watch_unqueued_uploads,
        create_feed(requests, F.col("request_id")),
        create_feed(tables.upload_log, epoch_seconds("logged_at")),
    )
