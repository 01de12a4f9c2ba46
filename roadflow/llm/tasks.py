"""Running array code inside Spark tasks, on slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadflow.llm.arrays import run_start_mask
from roadflow.sources.files import ship_library

SLICE_BYTES = 4 << 20

_GROUPS_PER_TASK = 64

Columns = Mapping[str, object]


def partition_filename(suffix: str) -> str:
    """The name of the file that the running task writes. Names sort in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


def release_memory() -> None:
    """Hand back what Arrow has freed. A worker would otherwise hold on to it, even while idle."""
    pa.default_memory_pool().release_unused()


def _prepare_arrow_schema(rows: DataFrame, schema: str) -> pa.Schema:
    ship_library(rows.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch([column.combine_chunks() for column in table], table.schema)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most `limit` more than their first element."""
    starts = np.flatnonzero(run_start_mask(np.cumsum(weights, dtype=np.int64) // limit))
    return (slice(*ends) for ends in pairwise([*starts.tolist(), len(weights)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold a few megabytes of `column`. No value is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for part in slice_by_weight(sizes, SLICE_BYTES):
            yield batch[part]


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """The columns that `work` yields for each partition's batches."""
    arrow_schema = _prepare_arrow_schema(rows, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batch for batch in batches if batch.num_rows):
            release_memory()
            yield pa.record_batch(dict(columns), schema=arrow_schema)
        release_memory()

    apply.__name__ = work.__name__
    return rows.mapInArrow(apply, schema)


def map_texts(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """The columns that `work` returns for each slice of rows with a `text`."""

    def each_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(work, split_batches(batches))

    each_slice.__name__ = work.__name__
    return map_partitions(rows, each_slice, schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """The columns that `work` returns for each group. The caller bounds the groups' size."""
    arrow_schema = _prepare_arrow_schema(rows, schema)

    def apply(group: pa.Table) -> pa.Table:
        columns = work(_to_record_batch(group))
        release_memory()
        return pa.table(dict(columns), schema=arrow_schema)

    apply.__name__ = work.__name__
    return rows.groupBy(*keys).applyInArrow(apply, schema)


def get_task_count(spark: SparkSession, groups: int) -> int:
    """The tasks for so many groups of a few megabytes: one each up to the number of shuffle
    partitions, and more than those where a task would otherwise grow with the data."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(min(groups, partitions), groups // _GROUPS_PER_TASK)


def map_numbered_groups(
    rows: DataFrame, groups: int, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """`map_groups` over a `group` from 0 to below `groups`.

    The groups are dealt to the tasks in turn, where hashing would leave some tasks with several
    times their share.
    """
    tasks = get_task_count(rows.sparkSession, groups)
    dealt = rows.withColumn("task", (F.col("group") % tasks).cast("int"))
    return map_groups(
        dealt.repartitionById(tasks, "task"), ["task", "group"], work, schema
    )
