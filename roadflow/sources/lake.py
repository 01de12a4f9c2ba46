"""The image lake and the other sinks that uploads are written to."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas
from roadflow.functions.names import parse_upload_date
from roadflow.sources.inputs import read_parquet
from roadflow.sources.queue import Queue
from roadflow.sources.table import Dimension, Partitioning, Table


class Lake:
    """Images stored in Parquet files, since one file per frame would not scale.

    The table is partitioned by the upload date in the object key, so key lookups can prune
    partitions. A plain Parquet export of lake objects can be read instead of the table.
    """

    def __init__(self, spark: SparkSession, path: str):
        partitioning = Partitioning("day", parse_upload_date("s3_key"), regroup=False)
        self.table = Table(spark, path, schemas.LAKE_OBJECTS, partitioning)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of all objects, or at least those whose `s3_key` is in `keys_df`."""
        if not self.table.exists():
            return read_parquet(self.table.spark, self.table.path, schemas.LAKE_OBJECTS)
        return self.table.read(
            None if keys_df is None else self.table.partitions_of(keys_df)
        )


@dataclass(frozen=True)
class Landing:
    """The landing zone for uploads: the image lake, the event queue and the sender receipts."""

    lake: Lake
    queue: Queue
    receipts: Dimension

    @classmethod
    def at(
        cls, spark: SparkSession, lake_path: str, queue_path: str, receipts_path: str
    ) -> "Landing":
        """Open the lake, queue and receipts table at separate paths."""
        return cls(
            Lake(spark, lake_path),
            Queue(spark, queue_path),
            Dimension(spark, receipts_path, schemas.RECEIPTS),
        )

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Landing":
        """Open the lake, queue and receipts table as subdirectories of `root`."""
        return cls.at(spark, f"{root}/lake", f"{root}/queue", f"{root}/receipts")
