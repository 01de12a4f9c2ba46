"""Object storage buckets with one file per image, used as an alternative to the lake."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.sources.folder import Folder

# An empty, "." or ".." path segment could resolve to another key's file or escape the bucket.
_UNSAFE_PATH_PATTERN = r"(?:^|/)\.{0,2}(?:/|\z)|\x00"


class Buckets:
    """Map buckets to directories under `root`, or to real buckets for a bare scheme like `s3://`.

    Files are named by object key. With `hashed`, bucket and file names are SHA-256 hashes instead,
    so a file system can store keys of any length and with any characters.
    """

    def __init__(self, spark: SparkSession, root: str, hashed: bool = False):
        self._prefix = (
            root if root.endswith("://") else f"{Folder(spark, root).qualified_path()}/"
        )
        self._hashed = hashed

    def path(self) -> Column:
        """Return the file path for a row's `bucket` and `s3_key`, or null if it is unsafe."""
        bucket, key = F.col("bucket"), F.col("s3_key")
        if self._hashed:
            bucket = F.sha2(bucket, 256)
            key = F.regexp_replace(F.sha2(key, 256), "^..", "$0/")
        relative_path = F.concat(bucket, F.lit("/"), key)
        is_safe = ~bucket.contains("/") & ~relative_path.rlike(_UNSAFE_PATH_PATTERN)
        return F.when(is_safe, F.concat(F.lit(self._prefix), relative_path))

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Return the requested objects with a `path` column instead of their content.

        Buckets are never listed. Each file is fetched by the task that scores it, so newly added
        files are found. Rows are small but slow to process, so the partition count is explicit.
        """
        num_partitions = keys_df.sparkSession.sparkContext.defaultParallelism
        distinct_keys_df = keys_df.select("bucket", "s3_key").distinct()
        return distinct_keys_df.withColumn("path", self.path()).repartition(
            num_partitions, "s3_key"
        )
