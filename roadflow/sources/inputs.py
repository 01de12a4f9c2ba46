"""Readers for plain Parquet inputs with explicit schemas."""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadflow import schemas
from roadflow.sources.table import Table

# By default, a file stream ignores files more than a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "3650000d"


class StarSchema(NamedTuple):
    """The fact and dimension tables used by reports. Dimensions may contain superseded rows."""

    facts: DataFrame
    images: DataFrame
    cameras: DataFrame
    vehicle_types: DataFrame


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet file or directory at `path` with the given schema."""
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files under `path`, reading about `batch_bytes` per micro-batch if set.

    Files are read regardless of age. A versioned `Table` cannot be streamed because its directory
    also contains files from uncommitted and superseded writes.
    """
    if Table(spark, path).exists():
        raise ValueError(
            f"{path} is a table whose files get rewritten; follow an append-only folder"
        )
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    columns = {name: [record[name] for record in records] for name in schema.names}
    return spark.createDataFrame(pa.table(columns), schema)


def _table_property(name: str, schema: StructType) -> property:
    return property(lambda self: self.read(name, schema))


class Tables:
    """Read tables from a directory of `<table>.parquet` exports or from a warehouse."""

    facts = _table_property("fact_traffic_flow", schemas.FACTS)
    images = _table_property("dim_images", schemas.IMAGES)
    cameras = _table_property("dim_cameras", schemas.CAMERAS)
    vehicle_types = _table_property("dim_vehicles", schemas.VEHICLE_TYPES)
    camera_updates = _table_property("camera_updates", schemas.CAMERA_UPDATES)
    calibration_rules = _table_property("calibration_rules", schemas.CALIBRATION_RULES)
    upload_requests = _table_property("upload_requests", schemas.UPLOAD_REQUESTS)
    upload_log = _table_property("upload_log", schemas.UPLOAD_LOG)
    queue_messages = _table_property("queue_messages", schemas.QUEUE_MESSAGES)
    lake_objects = _table_property("lake_objects", schemas.LAKE_OBJECTS)
    detector_results = _table_property("detector_results", schemas.DETECTOR_RESULTS)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table's Parquet export."""
        return f"{self._folder}/{name}.parquet"

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the named table with `schema`, falling back to its Parquet export."""
        table = Table(self.spark, f"{self._folder}/{name}", schema)
        if table.exists():
            return table.read()
        return read_parquet(self.spark, self.path(name), schema)

    def star(self) -> StarSchema:
        """Read the fact and dimension tables of the star schema."""
        return StarSchema(self.facts, self.images, self.cameras, self.vehicle_types)
