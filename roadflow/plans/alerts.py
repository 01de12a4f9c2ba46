"""Named queries for alerts and upload lag, computed from historical warehouse data."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.jobs.alerts import refresh_alerts
from roadflow.operators import alerts
from roadflow.plans.common import new_warehouse
from roadflow.sources.inputs import Tables


def _written(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return refresh_alerts(new_warehouse(spark), Tables(spark, folder), name).read()


def stuck_zero_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return alerts for cameras that report consecutive zero counts."""
    return _written(spark, folder, "stuck_zero_alerts")


def high_congestion_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return alerts for periods of sustained high congestion."""
    return _written(spark, folder, "high_congestion_alerts")


def silent_camera_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return alerts for registered cameras that stopped uploading or never uploaded."""
    return _written(spark, folder, "silent_camera_alerts")


def traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return frames whose vehicle total is an outlier for their camera and hour of day."""
    return alerts.traffic_anomalies(Tables(spark, folder).facts)


def upload_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return capture-to-upload lag statistics for each camera."""
    tables = Tables(spark, folder)
    return alerts.upload_lag(tables.facts, tables.images)


def late_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Return frames uploaded more than an hour after capture."""
    tables = Tables(spark, folder)
    return alerts.late_frames(tables.facts, tables.images)
