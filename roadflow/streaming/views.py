"""Materialized views maintained incrementally by streaming jobs.

Frames can arrive hours or months late and faulty clocks can run years ahead, so a watermark would
drop valid rows. Only the camera status, with one entry per camera, therefore uses Spark's state
store. The other views use their output table as state, and each batch reads only the subset it can
affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.names import request_camera_id
from roadflow.functions.numbers import floor_div
from roadflow.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    epoch_seconds,
    hour_start,
    seconds,
)
from roadflow.operators.detection import count_detections
from roadflow.operators.events import get_valid_events
from roadflow.operators.keys import first_by_key, latest_by_key, prefilter_by_keys
from roadflow.operators.uploads import file_size
from roadflow.schemas import INT, LONG, TEXT, TIME, record
from roadflow.sources.table import Batch, Table
from roadflow.sources.warehouse import Warehouse, partition_by_day
from roadflow.streaming.run import StreamRun, cached, validate_batch_order

FIRST_DELIVERIES_SCHEMA = record(
    event_id=TEXT,
    delivery_seq=LONG,
    enqueued_at=TIME,
    image_id=TEXT,
    camera_id=TEXT,
    capture_timestamp=TEXT,
)
HOURLY_COUNTS_SCHEMA = record(
    hour_start=TIME,
    camera_id=TEXT,
    vehicle_type_id=LONG,
    fact_rows=LONG,
    total_count=LONG,
    max_count=INT,
)
CAMERA_STATUS_SCHEMA = record(
    camera_id=TEXT,
    results=LONG,
    failed_results=LONG,
    event_id=TEXT,
    captured_at=TIME,
    total_vehicles=INT,
    congestion_level=TEXT,
)
CAMERA_SESSIONS_SCHEMA = record(
    camera_id=TEXT, started_at=TIME, ended_at=TIME, uploads=LONG, uploaded_bytes=LONG
)


def pass_first_deliveries(
    messages: DataFrame, warehouse: Warehouse, run: StreamRun
) -> Table:
    """Append each event's first valid delivery to `first_deliveries`.

    Duplicates are dropped however late they arrive. The job fails if a delivery arrives after a
    later delivery of the same event has already been written.
    """
    deliveries_table = warehouse.table("first_deliveries", FIRST_DELIVERIES_SCHEMA)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        events_df = get_valid_events(batch_df).select(*FIRST_DELIVERIES_SCHEMA.names)
        with cached(first_by_key(events_df, "event_id", "delivery_seq")) as deduped_df:
            if deliveries_table.has(batch) or not (row_count := deduped_df.count()):
                return
            history_df = deliveries_table.read().select("event_id", "delivery_seq")
            with cached(
                prefilter_by_keys(history_df, deduped_df, ["event_id"], row_count)
            ) as seen_df:
                validate_batch_order(deduped_df, seen_df, "event_id", "delivery_seq")
                deliveries_table.append(
                    deduped_df.join(seen_df, "event_id", "left_anti"), batch
                )

    run.consume(messages, process_batch)
    return deliveries_table


def track_hourly_counts(
    facts: DataFrame, warehouse: Warehouse, run: StreamRun
) -> Table:
    """Maintain running totals per hour, camera and vehicle type in `hourly_counts`."""
    counts_table = warehouse.table(
        "hourly_counts", HOURLY_COUNTS_SCHEMA, partition_by_day("hour_start")
    )

    def aggregate_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("hour_start", "camera_id", "vehicle_type_id").agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum("total_count").alias("total_count"),
            F.max("max_count").alias("max_count"),
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(aggregate_counts(batch_df)) as increments_df:
            counts_table.merge(increments_df, aggregate_counts, batch)

    fact_counts_df = facts.withColumn(
        "hour_start", hour_start("captured_at")
    ).selectExpr(
        "hour_start",
        "camera_id",
        "vehicle_type_id",
        "1 AS fact_rows",
        "vehicle_count AS total_count",
        "vehicle_count AS max_count",
    )
    run.consume(fact_counts_df, process_batch, rewrites=[counts_table])
    return counts_table


def track_camera_status(
    results: DataFrame,
    warehouse: Warehouse,
    run: StreamRun,
    max_lead: int = DAY_SECONDS,
) -> Table:
    """Upsert each camera's latest traffic state into `camera_status`.

    Failed results, and those captured more than `max_lead` seconds after they were scored, are
    counted but never used as the latest state.
    """
    status_table = warehouse.table("camera_status", CAMERA_STATUS_SCHEMA)
    is_valid = ~F.col("failed") & (
        F.expr("captured_at - scored_at") <= seconds(max_lead)
    )
    state = F.struct(
        "captured_at", "result_seq", "event_id", "total_vehicles", "congestion_level"
    )
    updates_df = (
        count_detections(results)
        .groupBy("camera_id")
        .agg(
            F.count("*").alias("results"),
            F.count_if("failed").alias("failed_results"),
            F.max(F.when(is_valid, state)).alias("newest"),
        )
        .select("*", "newest.*")
        .select(*CAMERA_STATUS_SCHEMA.names)
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Do not skip a replayed batch: reading it is what advances the state store.
        status_table.merge(
            batch_df, lambda df: latest_by_key(df, "camera_id", "results")
        )

    run.consume(
        updates_df, process_batch, output_mode="update", rewrites=[status_table]
    )
    return status_table


def merge_sessions(spans_df: DataFrame, max_gap: int) -> DataFrame:
    """Merge each camera's activity spans that overlap or are at most `max_gap` seconds apart."""
    window = Window.partitionBy("camera_id").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("started_at") - prev_max_end > seconds(max_gap)
    sessionized_df = spans_df.withColumn("opens", is_new_session).withColumn(
        "part", F.count_if("opens").over(window)
    )
    return _aggregate_spans(sessionized_df)


def _aggregate_spans(spans_df: DataFrame) -> DataFrame:
    aggregated_df = spans_df.groupBy("camera_id", "part").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("uploads").alias("uploads"),
        F.sum("uploaded_bytes").alias("uploaded_bytes"),
    )
    return aggregated_df.drop("part")


def track_camera_sessions(
    requests: DataFrame,
    warehouse: Warehouse,
    run: StreamRun,
    max_gap: int = HOUR_SECONDS,
) -> Table:
    """Maintain each camera's online sessions in `camera_sessions`.

    A late upload can merge two sessions. Requests may provide `uploaded_bytes` instead of the
    image. Each batch rewrites only the daily partitions in which a changed session ends.
    """
    sessions_table = warehouse.table(
        "camera_sessions", CAMERA_SESSIONS_SCHEMA, partition_by_day("ended_at")
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(_aggregate_spans(batch_df)) as spans_df:
            earliest_start = spans_df.agg(F.min("started_at")).first()[0]
            if sessions_table.has(batch) or not earliest_start:
                return
            start_day = str((earliest_start - timedelta(seconds=max_gap)).date())
            stored_df = sessions_table.read(
                [day for day in sessions_table.partitions() if day >= start_day]
            )
            existing_df = stored_df.join(
                spans_df.select("camera_id").distinct(), "camera_id"
            )
            with cached(
                merge_sessions(existing_df.unionByName(spans_df), max_gap)
            ) as merged_df:
                deletes_df = existing_df.subtract(merged_df)
                inserts_df = merged_df.subtract(existing_df)
                days = sessions_table.partitions_of(deletes_df.union(inserts_df))
                sessions_table.replace(
                    sessions_table.read(days).subtract(deletes_df).union(inserts_df),
                    batch,
                    days,
                )

    if "uploaded_bytes" not in requests.columns:
        requests = requests.withColumn("uploaded_bytes", file_size())
    # A bucket is too short to contain a session gap, so it can be pre-aggregated before sorting.
    time_bucket = floor_div(epoch_seconds("received_at"), max(1, max_gap // 2))
    upload_spans_df = requests.select(
        request_camera_id().alias("camera_id"),
        time_bucket.alias("part"),
        F.col("received_at").alias("started_at"),
        F.col("received_at").alias("ended_at"),
        F.lit(1).alias("uploads"),
        "uploaded_bytes",
    )
    run.consume(upload_spans_df, process_batch, rewrites=[sessions_table])
    return sessions_table
