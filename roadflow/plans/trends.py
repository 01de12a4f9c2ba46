"""Plans for time series analysis of traffic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import runs, trends
from roadflow.plans.common import STATUS_TIME
from roadflow.sources.inputs import Tables


def day_part_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each camera's traffic by peak, night and normal hours."""
    return trends.day_part_profile(Tables(spark, folder).facts)


def weekly_traffic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each camera's traffic by day of week and hour."""
    return trends.weekly_traffic_profile(Tables(spark, folder).facts)


def daily_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak traffic hour per camera and day."""
    return trends.daily_peak_hour(Tables(spark, folder).facts)


def most_congested_cameras(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most congested cameras per day."""
    tables = Tables(spark, folder)
    return trends.most_congested_cameras(tables.facts, tables.cameras)


def rolling_traffic_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return each camera's rolling average vehicle total over the trailing hour."""
    return trends.rolling_traffic_average(Tables(spark, folder).facts)


def week_over_week_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each camera's daily traffic with the same day of the previous week."""
    return trends.week_over_week_change(Tables(spark, folder).facts)


def congestion_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return congestion level transition counts and probabilities between consecutive frames."""
    return runs.congestion_transitions(Tables(spark, folder).facts)


def time_in_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seconds spent at each congestion level per camera and day."""
    return trends.time_in_congestion(Tables(spark, folder).facts)


def fill_hourly_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each camera's traffic to an hourly series, interpolating short gaps."""
    return trends.fill_hourly_gaps(Tables(spark, folder).facts)


def camera_status_board(
    spark: SparkSession, folder: str, at: datetime = STATUS_TIME
) -> DataFrame:
    """Return each registered camera's latest traffic state as of `at`."""
    tables = Tables(spark, folder)
    return trends.camera_status_board(tables.facts, tables.cameras, at)


def traffic_by_location_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic by each camera's location as of the capture time."""
    tables = Tables(spark, folder)
    return trends.traffic_by_location_as_of(tables.facts, tables.cameras)
