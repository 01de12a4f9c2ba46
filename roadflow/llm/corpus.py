"""Shared helpers for reading corpus tables, deduplicating by key and assigning group ids."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.id_filter import filter_ids
from roadflow.sources.scratch import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Return whether a row's `doc_id` is in the 25% holdout split, which no model trains on."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quoted(name: str) -> Column:
    """Return the column `name`, backtick-quoted so that special characters are taken literally."""
    return F.col(f"`{name.replace('`', '``')}`")


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per key, selecting only `key` (cast to long) and `columns`.

    Rows with a null key are dropped. Among duplicates, the row with the greatest value in the first
    of `columns` is kept, and the remaining columns break ties. Only duplicate rows are shuffled.
    """
    value_cols = [quoted(name) for name in columns]
    df = df.select(F.col(key).cast("long"), *value_cols).filter(F.col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = materialize(duplicate_keys, "repeated-ids")
    sort_key = F.struct(value_cols[0], F.struct(*value_cols[1:]).cast("string"))
    grouped = filter_ids(df, duplicate_keys, keep=True).groupBy(key)
    deduped = grouped.agg(
        F.max_by(F.struct(*value_cols), sort_key).alias("row")
    ).select(key, "row.*")
    return filter_ids(df, duplicate_keys, keep=False).unionByName(deduped)


def estimate_row_bytes() -> Column:
    """Return the byte length of `text` plus a per-row overhead, so empty texts also have weight."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 64


def estimate_group_count(df: DataFrame, weight: Column, target_weight: int) -> int:
    """Return the number of groups needed for a total `weight` of about `target_weight` each."""
    total_weight = df.agg(F.sum(weight)).first()[0] or 0
    return max(1, math.ceil(total_weight / target_weight))


def hash_group_id(num_groups: int | Column, *keys: str | Column) -> Column:
    """Hash `keys` to a pseudorandom group id that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_groups))


def explode_group_ids(num_groups: int | Column) -> Column:
    """Replicate each row once per group id, from 0 to `num_groups - 1`."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_groups) - 1))
