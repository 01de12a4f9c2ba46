"""Backfilling: feeding a stored table to a streaming job in order.

A file source takes files by age, and the files of a table are in no particular order. A replay
delivers the table's rows, all of them and unchanged, in consecutive ranges of a position.
"""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.sources.folder import Folder
from roadflow.sources.inputs import stream_parquet

Result = TypeVar("Result")

# Narrow rows compress so well that one file could otherwise hold most of an instalment.
_ROWS_PER_FILE = 1_000_000


class ReplaySource:
    """A table cut into instalments of about equal size by a numeric `position`."""

    def __init__(self, rows: DataFrame, position: Column, path: str, instalments: int):
        self.instalments = instalments
        self._rows = rows
        self._folder = Folder(rows.sparkSession, path)
        position = position.cast("double")
        quantiles = [index / instalments for index in range(1, instalments)]
        cuts = rows.select(position.alias("at")).approxQuantile("at", quantiles, 0.01)
        instalment = sum(
            (F.when(position > cut, 1).otherwise(0) for cut in cuts), F.lit(0)
        )
        writer = rows.withColumn("instalment", instalment).write.partitionBy(
            "instalment"
        )
        writer.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(f"{path}/waiting")
        Folder(rows.sparkSession, f"{path}/inbox").create()

    def deliver(self, index: int) -> DataFrame:
        """Move one instalment into the inbox, and return the inbox as a stream."""
        if self._folder.has(waiting := f"waiting/instalment={index}"):
            self._folder.rename(waiting, f"inbox/{index}")
        inbox = f"{self._folder.path}/inbox"
        return stream_parquet(self._rows.sparkSession, inbox, self._rows.schema)


def replay(job: Callable[..., Result], *feeds: ReplaySource) -> Result:
    """Run `job` on the feeds' streams after each delivery. Every later run is a restart."""
    for index in range(max(feed.instalments for feed in feeds)):
        result = job(*[feed.deliver(index) for feed in feeds])
    return result
