"""A file-based event queue that can be used as a Structured Streaming source."""

from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas
from roadflow.sources.folder import Folder
from roadflow.sources.inputs import stream_parquet


class Queue:
    """An append-only message directory. Each consumer tracks its progress in its own checkpoint."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def create(self) -> None:
        """Create the queue directory if it does not exist."""
        self._folder.create()

    def publish(self, messages_df: DataFrame, name: str) -> None:
        """Publish messages atomically under `name`. Do nothing if `name` was already published."""
        if not self._folder.has(name):
            staging_dir = self._folder.fresh_name("_draft")
            output_df = messages_df.select(*schemas.QUEUE_MESSAGES.names)
            output_df.write.parquet(f"{self._folder.path}/{staging_dir}")
            self._folder.rename(staging_dir, name)

    def read(self, named: str = "") -> DataFrame:
        """Read all messages, or only those published under a name with the prefix `named`."""
        names = [name for name in self._folder.names() if name.startswith(named)]
        reader = self._spark.read.schema(schemas.QUEUE_MESSAGES)
        return reader.parquet(*[f"{self._folder.path}/{name}" for name in names])

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Return the messages as a streaming DataFrame."""
        return stream_parquet(
            self._spark, self._folder.path, schemas.QUEUE_MESSAGES, batch_bytes
        )
