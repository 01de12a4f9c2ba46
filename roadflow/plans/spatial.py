"""Plans for geospatial traffic analysis."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import spatial
from roadflow.sources.inputs import Tables


def traffic_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic by grid cell and hour of day for a heat map."""
    tables = Tables(spark, folder)
    return spatial.traffic_grid(tables.facts, tables.cameras)


def neighbour_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the correlation of hourly traffic for each pair of neighbouring cameras."""
    tables = Tables(spark, folder)
    return spatial.neighbour_correlation(tables.facts, tables.cameras)


def camera_corridors(spark: SparkSession, folder: str) -> DataFrame:
    """Group cameras into road corridors: the connected components of the neighbour graph."""
    return spatial.camera_corridors(Tables(spark, folder).cameras)


def jam_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster high congestion across neighbouring cameras and consecutive hours."""
    tables = Tables(spark, folder)
    return spatial.jam_clusters(tables.facts, tables.cameras)
