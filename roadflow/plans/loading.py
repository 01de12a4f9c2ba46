"""Named queries for consuming the queue, running object detection and loading the star schema."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.detectors.neural import NeuralModel
from roadflow.detectors.stand_in import stand_in_detector
from roadflow.domain import COUNT_COLUMNS
from roadflow.functions.times import to_calendar_date, parse_iso_time
from roadflow.functions.traffic import day_part
from roadflow.jobs import dead_letters, load, setup
from roadflow.operators import counting, detection, events
from roadflow.operators.dimensions import classify_merge_outcomes
from roadflow.operators.frames import aggregate_partial_counts
from roadflow.operators.keys import spread
from roadflow.plans.common import (
    LOAD_TIME,
    create_feed,
    create_stream_run,
    new_warehouse,
)
from roadflow.sources.inputs import Tables, stream_parquet
from roadflow.sources.lake import Lake
from roadflow.sources.queue import Queue
from roadflow.sources.scratch import scratch_path
from roadflow.sources.table import Batch
from roadflow.streaming.replay import replay


def _create_queue_load(
    tables: Tables, counter: counting.Counter | None = None, **options
) -> load.QueueLoad:
    counter = counter or counting.make_counter_with_fallback(stand_in_detector)
    lake = Lake(tables.spark, tables.path("lake_objects"))
    return load.QueueLoad(new_warehouse(tables.spark), lake, counter, **options)


def _drain_queue(job: load.QueueLoad, tables: Tables) -> DataFrame:
    """Load all pending messages and return the resulting fact table."""
    pending_df = stream_parquet(
        tables.spark, tables.path("queue_messages"), schemas.QUEUE_MESSAGES
    )
    job.run(pending_df, create_stream_run(tables.spark))
    return job.warehouse.facts.read()


def decode_events(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Parse valid queue messages into typed events."""
    return events.to_work_items(
        events.get_valid_events(Tables(spark, folder).queue_messages), load_time
    )


def dead_letter_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write invalid messages to the dead-letter table and return their rejection reasons."""
    table = new_warehouse(spark).dead_letters
    dead_letters.quarantine_messages(
        Tables(spark, folder).queue_messages, table, Batch("queue")
    )
    body_bytes = F.expr("bigint(coalesce(octet_length(body), 0))")
    return table.read().withColumn("body_bytes", body_bytes).drop("body")


def replay_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and republish dead-lettered events, labelling each as replayed or parked."""
    tables = Tables(spark, folder)
    table = new_warehouse(spark).dead_letters
    dead_letters.quarantine_messages(tables.queue_messages, table, Batch("queue"))
    queue = Queue(spark, scratch_path(spark, "queue"))
    attempts_df = dead_letters.replay_dead_letters(table, tables.lake_objects, queue)
    return attempts_df.withColumn(
        "uploaded_at", parse_iso_time("uploaded_at")
    ).selectExpr(
        "delivery_seq",
        *events.REQUIRED_FIELDS,
        "if(repaired, 'replayed', 'parked') AS outcome",
    )


def detect_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the detected classes or failure reason for each object in the lake."""
    objects_df = spread(Tables(spark, folder).lake_objects, "s3_key")
    return detection.detect_objects(objects_df, stand_in_detector)


def count_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five per-type counts and the congestion level for each detector result."""
    return detection.select_detection_counts(Tables(spark, folder).detector_results)


def fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Build five fact rows, one per vehicle type, for each external detector result."""
    return counting.fact_rows(
        detection.to_scored_frames(Tables(spark, folder).detector_results)
    )


def dim_image_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Build one image dimension row for each image referenced by pending messages."""
    return events.dim_image_rows(decode_events(spark, folder))


def confidence_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how confidence thresholds would change each camera's counts and congestion levels."""
    return detection.confidence_threshold_sweep(Tables(spark, folder).detector_results)


def calibrate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored frame's total and congestion level after per-camera calibration."""
    tables = Tables(spark, folder)
    return counting.calibrate_counts(
        tables.facts, tables.calibration_rules, tables.vehicle_types
    )


def load_image_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert queued images into a copy of the image dimension and return the result."""
    tables = Tables(spark, folder)
    warehouse = new_warehouse(spark)
    warehouse.images.replace(tables.images)
    previous_load_seq = warehouse.images.last_load_seq()
    load.load_image_dimension(warehouse, tables.queue_messages, Batch("queue"))
    return classify_merge_outcomes(
        warehouse.images.read(), "image_id", previous_load_seq
    )


def process_queue(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Drain the queue into a new warehouse and return the fact rows for each message."""
    tables = Tables(spark, folder)
    facts_df = _drain_queue(_create_queue_load(tables, load_time=load_time), tables)
    return facts_df.select("delivery_seq", *schemas.FACTS.names)


def process_queue_without_model(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Drain the queue with no model installed and return the imputed counts."""
    tables = Tables(spark, folder)
    missing_model = NeuralModel(f"{scratch_path(spark, 'models')}/detector.onnx")
    imputer = counting.make_range_imputer(tables.calibration_rules)
    counter = counting.make_counter_with_fallback(missing_model.detector, imputer)
    facts_df = _drain_queue(
        _create_queue_load(tables, counter, load_time=load_time), tables
    )
    message_key = ("delivery_seq", "event_id", "camera_id")
    day_parts_df = decode_events(spark, folder, load_time).select(
        "delivery_seq", day_part(F.col("capture_hour")).alias("day_part")
    )
    return (
        aggregate_partial_counts(
            facts_df, key=(*message_key, "count_source", "congestion_level")
        )
        .join(day_parts_df, "delivery_seq")
        .select(
            *message_key, "day_part", "count_source", *COUNT_COLUMNS, "congestion_level"
        )
    )


def resume_queue_load(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load the queue across stream restarts, then aggregate the facts by camera and date."""
    tables = Tables(spark, folder)
    job = _create_queue_load(tables, load_time=load_time)
    source = create_feed(tables.queue_messages, F.col("delivery_seq"), instalments=3)
    replay(partial(job.run, run=create_stream_run(spark)), source)
    return (
        job.warehouse.facts.read()
        .groupBy("camera_id", to_calendar_date("captured_at").alias("capture_date"))
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("event_id").alias("distinct_events"),
            F.sum("vehicle_count").alias("total_vehicles"),
        )
    )


def merge_new_events(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load only new events into a copy of the fact table and return each message's outcome."""
    tables = Tables(spark, folder)
    job = _create_queue_load(tables, once_per_event=True, load_time=load_time)
    setup.import_facts(job.warehouse, tables.facts)
    totals_df = (
        _drain_queue(job, tables)
        .filter("delivery_seq IS NOT NULL")
        .groupBy("delivery_seq")
        .agg(F.sum("vehicle_count").alias("total_vehicles"))
    )
    return job.warehouse.deliveries.read().join(totals_df, "delivery_seq", "left")
