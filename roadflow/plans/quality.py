"""Data quality checks for the uploads, the data lake and the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadflow.detectors.stand_in import stand_in_detector
from roadflow.jobs import repairs, validation
from roadflow.operators import lake, quality
from roadflow.operators.events import get_valid_events
from roadflow.plans.common import LOAD_TIME, new_warehouse
from roadflow.sources.inputs import Tables


def validate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid uploads and return their rule violations."""
    tables = Tables(spark, folder)
    return validation.validate_uploads(
        new_warehouse(spark), tables.upload_requests, tables.cameras
    )


def validate_facts(
    spark: SparkSession, folder: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Quarantine invalid frames in the fact table and return their rule violations."""
    tables = Tables(spark, folder)
    warehouse = new_warehouse(spark)
    return validation.validate_facts(
        warehouse, tables.facts, tables.vehicle_types, run_time
    )


def validate_cameras(spark: SparkSession, folder: str) -> DataFrame:
    """Return cameras with invalid coordinates or an invalid location."""
    tables = Tables(spark, folder)
    return quality.validate_cameras(tables.cameras, tables.facts)


def star_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity and return the unmatched keys that report joins silently drop."""
    return quality.star_integrity(Tables(spark, folder).star())


def reconcile_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Return discrepancies between the lake, the queue and the warehouse."""
    tables = Tables(spark, folder)
    valid_events = get_valid_events(tables.queue_messages)
    return lake.reconcile_lake(tables.lake_objects, valid_events, tables.images)


def duplicate_load_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate loads inflate each camera's totals."""
    return quality.duplicate_load_impact(Tables(spark, folder).facts)


def review_sample(spark: SparkSession, folder: str, salt: str = "review:") -> DataFrame:
    """Sample images deterministically per camera and congestion level for manual count review."""
    tables = Tables(spark, folder)
    return quality.review_sample(tables.facts, tables.images, salt=salt)


def record_failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cause of every store, publish, image load and detection failure to one table."""
    tables = Tables(spark, folder)
    return repairs.record_failure_causes(
        new_warehouse(spark), tables, stand_in_detector
    )
