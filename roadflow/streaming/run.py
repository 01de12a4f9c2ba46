"""Checkpointed execution of Structured Streaming jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.sources.folder import Folder
from roadflow.sources.table import Batch, Table

_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across several writes. Lost blocks are recomputed.

    By default a cached plan keeps every shuffle partition, which would turn a small batch into
    hundreds of files. The setting that lets Spark coalesce them is only needed during `persist()`.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_COALESCE_CACHED)
    conf.set(_COALESCE_CACHED, "true")
    try:
        rows.persist()
    finally:
        conf.set(_COALESCE_CACHED, previous_value)
    try:
        yield rows
    finally:
        rows.unpersist()


def validate_batch_order(
    batch_df: DataFrame, processed_df: DataFrame, key_col: str, seq_col: str
) -> None:
    """Raise if a batch row has a lower `seq_col` than an already processed row with the same key.

    A file stream reads files by modification time, which may not match the order of their rows.
    """
    min_seq_df = batch_df.groupBy(key_col).agg(F.min(seq_col).alias("arrived"))
    max_seq_df = processed_df.groupBy(key_col).agg(F.max(seq_col).alias("taken"))
    if (
        late_row := min_seq_df.join(max_seq_df, key_col)
        .filter("arrived < taken")
        .first()
    ):
        raise ValueError(
            f"{seq_col} {late_row.arrived} of {key_col} {late_row[key_col]!r} arrived after {late_row.taken}; "
            "deliver the files in order, or replay the table through a Feed"
        )


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming job.

    Without an `interval` such as "30 seconds", the job processes all available input and stops.
    """

    checkpoint: str
    interval: str | None = None

    def consume(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, Batch], None],
        output_mode: str = "append",
        rewrites: Sequence[Table] = (),
    ) -> None:
        """Call `process_batch` on each micro-batch, committing the batch only after it returns.

        After a crash the same rows are replayed with the same `Batch`. Files that this run
        supersedes in the `rewrites` tables are purged one batch later so that readers can finish.
        """
        writer_name = self._writer_name(Folder(stream_df.sparkSession, self.checkpoint))

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            for table in rewrites:
                table.purge()
            process_batch(batch_df, Batch(writer_name, batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.foreachBatch(run_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    @staticmethod
    def _writer_name(checkpoint_dir: Folder) -> str:
        """Get or create a unique writer name, since batch IDs restart with each new checkpoint."""
        if not checkpoint_dir.has("writer"):
            checkpoint_dir.publish("writer", f"stream-{uuid4().hex}".encode())
        return checkpoint_dir.read("writer").decode()
