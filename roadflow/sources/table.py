"""Versioned Parquet tables with atomic, idempotent commits.

Spark's `overwrite` deletes before writing and its `append` duplicates rows on retry, so neither is
safe in a job that can fail at any point. Here, each write goes to a new directory and is committed
by a small version file that lists the table's data directories and committed batches. Readers get
snapshot isolation. A table supports only one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadflow.sources.folder import Folder


class Batch(NamedTuple):
    """An idempotency key for an input batch. Each writer's numbers must increase monotonically."""

    writer: str
    number: int = 0


class Partitioning(NamedTuple):
    """A partition column's name and the numeric, date or string expression that computes it.

    With `regroup`, writes are rebalanced to coalesce small partitions and split large ones. This
    requires a shuffle, which is not worthwhile for image bytes or for very few partitions.
    `salt` is a low-cardinality, uniform SQL expression that spreads each partition across tasks.
    """

    name: str
    value: Column
    regroup: bool = True
    salt: str = "0"


@dataclass
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)


def _version_file_path(number: int) -> str:
    return f"_versions/{number:012d}.json"


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_value(folder: str) -> str:
    """Return a directory's partition value, or '' for an unpartitioned table."""
    return folder.partition("=")[2]


def _source_file_partitioning(folder: str) -> Partitioning:
    """Infer a partitioning from `folder` that keeps each row in its source file's partition."""
    column_name = folder.partition("/")[2].partition("=")[0]
    return Partitioning(
        column_name, F.regexp_extract("_metadata.file_path", "=([^/]*)/[^/]*$", 1)
    )


class Table:
    """A versioned Parquet table. If no schema is declared, the first write determines it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partitioning: Partitioning | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.partitioning = partitioning
        self._folder = Folder(spark, path)
        self._declared = schema
        self._sort_by = sort_by
        self._known = _Version()
        self._written: set[str] = set()

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self._folder.path

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return self._current().number > 0

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(self._known, self._declared, [], {})

    def has(self, batch: Batch | None) -> bool:
        """Return whether `batch` has already been committed."""
        return (
            batch is not None
            and self._current().marks.get(batch.writer, -1) >= batch.number
        )

    def batches(self) -> dict[str, int]:
        """Return the last committed batch number for each writer."""
        return dict(self._current().marks)

    def partitions(self) -> list[str]:
        """List the partition values in the current version."""
        return sorted(
            {_parse_partition_value(folder) for folder in self._current().folders}
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in `df`."""
        values_df = df.select(self.partitioning.value.alias("value")).distinct()
        return [str(row.value) for row in values_df.collect()]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        folders = self._current().folders
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        return self._read(folders)

    def added_since(self, version: int) -> tuple[DataFrame, int]:
        """Return the rows in files added after `version`, and the current version number."""
        current = self._current()
        old_folders = set(self._version(version).folders if version > 0 else [])
        return (
            self._read([name for name in current.folders if name not in old_folders]),
            current.number,
        )

    def _read(self, folders: list[str]) -> DataFrame:
        schema = self._schema()
        if schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders])

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append `df` to the table."""
        self._change(df, batch, keep=lambda partition: True)

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `df`."""
        replace_all = partitions is None
        self._change(
            df,
            batch,
            keep=lambda partition: not replace_all and partition not in partitions,
        )

    def rebuild(self, df: DataFrame, batches: Mapping[str, int]) -> None:
        """Overwrite the table with `df` and mark the `batches` it already includes as committed."""
        self._change(df, None, keep=lambda partition: False, marks=batches)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Rewrite the partitions affected by `df`, applying `combine` to existing and new rows."""
        if self.has(batch):
            return
        if not self._current().folders:
            self.append(combine(df), batch)
        elif self.partitioning is None:
            self.replace(combine(self.read().unionByName(df)), batch)
        elif affected_partitions := self.partitions_of(df):
            self.replace(
                combine(self.read(affected_partitions).unionByName(df)),
                batch,
                affected_partitions,
            )

    def compact(self, max_writes: int = 16) -> None:
        """Compact each partition that is fragmented across more than `max_writes` writes."""
        folders = self._current().folders
        write_counts = Counter(map(_parse_partition_value, folders))
        if fragmented := [
            partition for partition, count in write_counts.items() if count > max_writes
        ]:
            table = self
            if self.partitioning is None and any(fragmented):
                table = Table(
                    self.spark,
                    self.path,
                    partitioning=_source_file_partitioning(folders[0]),
                )
            table.replace(table.read(fragmented), partitions=fragmented)

    def superseded(self) -> list[str]:
        """List unreferenced directories. Only delete them while no job is writing to the table."""
        live_folders = set(self._current().folders)
        write_ids = [name for name in self._folder.names() if name not in live_folders]
        leaf_folders = [
            leaf
            for name in write_ids
            for leaf in self._partition_folders(name) or [name]
        ]
        return [
            f"{self.path}/{leaf}" for leaf in leaf_folders if leaf not in live_folders
        ]

    def purge(self) -> None:
        """Delete only the superseded directories that this instance wrote."""
        live_folders = set(self._current().folders)
        live_write_ids = {_parse_write_id(folder) for folder in live_folders}
        for folder in self._written - live_folders:
            self._folder.discard(
                folder
                if _parse_write_id(folder) in live_write_ids
                else _parse_write_id(folder)
            )
        self._written &= live_folders

    def _current(self) -> _Version:
        """Find the latest version by exponential search, to avoid listing a long history."""
        number, step = self._known.number, 1
        while step:
            if self._folder.has(_version_file_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._known.number:
            self._known = self._version(number)
        return self._known

    def _version(self, number: int) -> _Version:
        return _Version(**json.loads(self._folder.read(_version_file_path(number))))

    def _schema(self) -> StructType | None:
        stored_schema = self._known.schema
        return self._declared or (stored_schema and StructType.fromJson(stored_schema))

    def _change(
        self,
        df: DataFrame,
        batch: Batch | None,
        keep: Callable[[str], bool],
        marks: Mapping[str, int] | None = None,
    ) -> None:
        if self.has(batch):
            return
        base = self._current()
        schema = self._schema() or df.schema
        retained_folders = [
            folder for folder in base.folders if keep(_parse_partition_value(folder))
        ]
        new_folders = self._write(df, schema)
        batch_marks = {batch.writer: batch.number} if batch else {}
        self._commit(
            base,
            schema,
            retained_folders + new_folders,
            {**(marks or {}), **batch_marks},
        )

    def _write(self, df: DataFrame, schema: StructType) -> list[str]:
        cast_exprs = [
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) `{f.name}`"
            for f in schema
        ]
        partition_cols = [self.partitioning.name] if self.partitioning else []
        if partition_cols:
            name, value, rebalance, salt = self.partitioning
            df = df.withColumns({name: value, "salt": F.expr(salt)})
            df = df.hint("rebalance", name, "salt") if rebalance else df
        df = df.selectExpr(*cast_exprs, *partition_cols)
        if self._sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self._sort_by)
        write_id = self._folder.fresh_name("write")
        df.write.parquet(f"{self.path}/{write_id}", partitionBy=partition_cols)
        folders = self._partition_folders(write_id) if partition_cols else [write_id]
        self._written.update(folders)
        return folders

    def _partition_folders(self, write_id: str) -> list[str]:
        return [f"{write_id}/{partition}" for partition in self._folder.names(write_id)]

    def _commit(
        self, base: _Version, schema: StructType, folders: list[str], marks: dict
    ) -> None:
        version = _Version(
            base.number + 1, schema.jsonValue(), folders, {**base.marks, **marks}
        )
        self._folder.publish(
            _version_file_path(version.number), json.dumps(asdict(version)).encode()
        )
        self._known = version


class Dimension(Table):
    """A dimension table with full history. Each key's current row has the highest `load_seq`."""

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Upsert by appending `df` with the next `load_seq`. Expects one row per key."""
        load_seq = self.last_load_seq() + 1
        sequenced_df = df.withColumn("load_seq", F.lit(load_seq))
        self._change(
            sequenced_df,
            batch,
            keep=lambda partition: True,
            marks={"load_seq": load_seq},
        )

    def last_load_seq(self) -> int:
        """Return the highest `load_seq`, scanning only if the last write was not an upsert."""
        version = self._current()
        if version.marks.get("load_seq") is not None or not version.folders:
            return version.marks.get("load_seq") or 0
        return self.read().agg(F.max("load_seq")).first()[0] or 0

    def _commit(
        self, base: _Version, schema: StructType, folders: list[str], marks: dict
    ) -> None:
        super()._commit(base, schema, folders, {"load_seq": None, **marks})
