"""Adapters for images and messages stored in external systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.sources.folder import Folder

# Low bits of `delivery_seq` reserved for the Kafka partition. The offset uses the higher bits.
_PARTITION_BITS = 16


def read_bucket_objects(spark: SparkSession, path: str, bucket: str) -> DataFrame:
    """Read a bucket with one file per image, such as `s3a://raw-images`, as lake objects."""
    prefix = f"{Folder(spark, path).qualified_path()}/"
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("s3_key"),
        F.lit(bucket).alias("bucket"),
        "content",
        F.lit(None).cast("string").alias("content_type"),
        F.expr("convert_timezone('UTC', modificationTime) AS stored_at"),
    )


def kafka_to_queue_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to queue messages, preserving order within each partition."""
    return kafka_df.selectExpr(
        f"shiftleft(offset, {_PARTITION_BITS}) + partition AS delivery_seq",
        "convert_timezone('UTC', timestamp) AS enqueued_at",
        "value AS body",
    )
