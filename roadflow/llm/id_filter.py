"""Filter wide rows by id, broadcasting or shuffling the ids to avoid shuffling the rows."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.tasks import Columns, map_groups
from roadflow.operators.keys import MAX_BROADCAST_KEYS
from roadflow.sources.files import create_folder, publishing, read_file
from roadflow.sources.scratch import scratch_path

# A file split (`stretch`) covers this many consecutive rows, which caps its id list at 8 MB.
_ROWS_PER_STRETCH = 1_000_000
_ID = np.dtype("<i8")


def _get_file_split_id(rows: DataFrame) -> Column | None:
    """Return an id for each row's Parquet file split, or None if file metadata is unavailable."""
    try:
        metadata = rows.metadataColumn("_metadata")
        split_id = F.xxhash64(
            metadata.file_path, F.floor(metadata.row_index / _ROWS_PER_STRETCH)
        )
        rows.select(split_id)
    except AnalysisException:
        return None
    return split_id


def _store_lists(ids_by_split: DataFrame, ids: DataFrame) -> str:
    """Write one file per split (`stretch`) listing its ids that are in `ids`; return the folder.

    A split with no matches gets an empty file, so that a missing file is always an error.
    """
    spark = ids_by_split.sparkSession
    folder = create_folder(spark, scratch_path(spark, "id-lists"))

    def write_id_list(group: pa.RecordBatch) -> Columns:
        with publishing(f"{folder}/{group['stretch'][0]}") as file:
            file.write(group["id"].drop_null().to_numpy().astype(_ID).tobytes())
        return {"stretch": group["stretch"][:1]}

    matched = ids_by_split.join(ids.toDF("id"), "id", "left_semi")
    matched = matched.unionByName(
        ids_by_split.select("stretch").distinct(), allowMissingColumns=True
    )
    map_groups(matched, ["stretch"], write_id_list, "stretch long").count()
    return folder


def _is_in_split_ids(folder: str, stretch: Column, row_id: Column) -> Column:
    """Return whether a row's id is in its split's id list. Tasks read only the lists they need."""

    @F.arrow_udf("boolean")
    def is_in_id_list(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        read_cached = lru_cache(maxsize=1)(read_file)
        for split_ids, row_ids in batches:
            id_bytes = b"".join(
                read_cached(f"{folder}/{split_id}") for split_id in split_ids.unique()
            )
            yield pc.is_in(row_ids, pa.array(np.frombuffer(id_bytes, _ID)))

    return is_in_id_list(stretch, row_id)


def filter_ids(rows: DataFrame, ids: DataFrame, keep: bool) -> DataFrame:
    """Keep or drop the rows whose integer id is in `ids`, a materialized table of that one column.

    Up to two million ids are broadcast. Larger sets are joined against the id column alone and
    written out per file split, so each task reads only its own ids. Neither strategy shuffles the
    text. If the set is too large to broadcast and the rows have no Parquet file metadata, this
    falls back to a regular join. All strategies give the same result, and null ids never match.
    """
    if ids.count() <= MAX_BROADCAST_KEYS:
        ids = F.broadcast(ids)
    elif (split_id := _get_file_split_id(rows)) is not None:
        row_id = F.col(ids.columns[0]).cast("long")
        folder = _store_lists(
            rows.select(split_id.alias("stretch"), row_id.alias("id")), ids
        )
        return rows.filter(_is_in_split_ids(folder, split_id, row_id) == keep)
    return rows.join(ids, ids.columns, "left_semi" if keep else "left_anti").select(
        rows["*"]
    )
