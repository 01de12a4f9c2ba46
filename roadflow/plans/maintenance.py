"""Named queries for warehouse setup, maintenance and rollups."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.detectors.stand_in import stand_in_detector
from roadflow.domain import COUNT_COLUMNS
from roadflow.jobs import maintenance, setup
from roadflow.jobs import rollups as rollup_jobs
from roadflow.jobs.lake import expire_images
from roadflow.operators import frames, rollups
from roadflow.operators.dimensions import classify_merge_outcomes
from roadflow.plans.common import LOAD_TIME, new_warehouse
from roadflow.sources.inputs import Tables
from roadflow.sources.lake import Lake
from roadflow.sources.scratch import scratch_path
from roadflow.sources.table import Batch


def create_warehouse(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Create a warehouse and return its rows, running setup twice to demonstrate idempotency."""
    warehouse = new_warehouse(spark)
    seed_cameras_df = Tables(spark, folder).cameras
    for _ in range(2):
        setup.create_warehouse(warehouse, seed_cameras_df, load_time)
    star = warehouse.star()

    def select_members(
        df: DataFrame, table_name: str, key_col: str, name_col: str, *extra_cols: str
    ) -> DataFrame:
        exprs = (
            f"'{table_name}' table_name",
            f"string({key_col}) member_key",
            f"{name_col} member_name",
        )
        return df.selectExpr(*exprs, *extra_cols)

    camera_cols = ("latitude", "longitude", "created_at")
    other_members_df = (
        select_members(
            star.vehicle_types, "dim_vehicles", "vehicle_type_id", "vehicle_type_name"
        )
        .union(select_members(star.images, "dim_images", "image_id", "filename"))
        .union(select_members(star.facts, "fact_traffic_flow", "event_id", "camera_id"))
    )
    cameras_df = select_members(
        star.cameras, "dim_cameras", "camera_id", "location", *camera_cols
    )
    return cameras_df.unionByName(other_members_df, allowMissingColumns=True)


def upsert_cameras(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert camera updates into a copy of the camera dimension and return the result."""
    tables = Tables(spark, folder)
    warehouse = new_warehouse(spark)
    warehouse.cameras.replace(tables.cameras)
    previous_load_seq = warehouse.cameras.last_load_seq()
    maintenance.upsert_cameras(
        warehouse, tables.camera_updates, load_time, Batch("updates")
    )
    return classify_merge_outcomes(
        warehouse.cameras.read(), "camera_id", previous_load_seq
    )


def compact_image_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the image dimension with only the latest loaded row for each image."""
    target = new_warehouse(spark).table("compacted_images")
    maintenance.compact_image_dimension(Tables(spark, folder).images, target)
    return target.read()


def dedupe_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the fact table with duplicates from repeated loads removed."""
    target = new_warehouse(spark).table("cleaned_facts")
    maintenance.deduplicate_facts(Tables(spark, folder).facts, target)
    return target.read()


def partition_and_expire_facts(
    spark: SparkSession,
    folder: str,
    as_of: datetime = LOAD_TIME,
    retention_days: int = 90,
) -> DataFrame:
    """Partition facts by month, apply the retention policy and return each partition's outcome."""
    warehouse = new_warehouse(spark)
    setup.import_facts(warehouse, Tables(spark, folder).facts)
    expired_df = maintenance.expire_facts(
        warehouse.facts, as_of - timedelta(days=retention_days)
    )
    warehouse.facts.purge()
    retained_df = (
        warehouse.facts.read()
        .groupBy(warehouse.facts.partitioning.value.alias("capture_month"))
        .agg(
            F.count("*").alias("kept_rows"),
            F.sum("vehicle_count").alias("kept_vehicles"),
        )
    )
    outcome = (
        F.when(F.isnull("expired_rows"), "kept")
        .when(F.isnull("kept_rows"), "dropped")
        .otherwise("trimmed")
    )
    return (
        retained_df.join(expired_df, "capture_month", "full")
        .withColumn("outcome", outcome)
        .fillna(0)
    )


def expire_lake_images(
    spark: SparkSession,
    folder: str,
    as_of: datetime = LOAD_TIME,
    retention_days: int = 3,
) -> DataFrame:
    """Apply the retention policy to a copy of the lake and return each object's outcome."""
    tables = Tables(spark, folder)
    lake = Lake(spark, scratch_path(spark, "lake"))
    lake.table.append(tables.lake_objects)
    deletion_log = new_warehouse(spark).table("deleted_images")
    cutoff = as_of - timedelta(days=retention_days)
    return expire_images(
        lake, tables.queue_messages, tables.images, deletion_log, cutoff
    )


def rescore_stored_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore frames whose images are still in the lake, using a copy of the fact table."""
    tables = Tables(spark, folder)
    warehouse = new_warehouse(spark)
    setup.import_facts(warehouse, tables.facts)
    rescored_df = maintenance.rescore_stored_frames(
        warehouse.facts, tables.images, tables.lake_objects, stand_in_detector
    )
    return rescored_df.selectExpr(
        "event_id",
        "image_id",
        "camera_id",
        "captured_at",
        "old_total",
        *COUNT_COLUMNS,
        "bigint(total_vehicles) AS new_total",
        "congestion_level AS new_level",
    )


def frame_counts_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the facts to one row per frame with a count column per vehicle type."""
    return frames.frame_counts_wide(Tables(spark, folder).facts)


def hourly_camera_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the rollup of frames by camera and hour."""
    return rollup_jobs.build_hourly_rollup(
        new_warehouse(spark), Tables(spark, folder).facts
    )


def update_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new detector results into the stored hourly rollup and return the changes."""
    tables = Tables(spark, folder)
    warehouse = new_warehouse(spark)
    rollup_jobs.build_hourly_rollup(warehouse, tables.facts)
    return rollup_jobs.update_hourly_rollup(
        warehouse, tables.detector_results, tables.facts, Batch("detector")
    )


def daily_traffic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the rollup by day, camera and vehicle type, including subtotals."""
    return rollup_jobs.build_daily_rollup(
        new_warehouse(spark), Tables(spark, folder).facts
    )


def approx_distinct_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Write a sketch per camera and day, then estimate distinct frame counts at four grains."""
    sketches_df = rollup_jobs.build_sketches(
        new_warehouse(spark), Tables(spark, folder).facts
    )
    return rollups.approx_distinct_frames(sketches_df)


def approx_inference_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return median and tail inference latency per camera and overall."""
    return rollups.inference_percentiles(Tables(spark, folder).facts)
