"""Key-based operations: deduplication, repartitioning and skew-tolerant joins."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys are broadcast as 8-byte hashes, so this many make a lookup table of about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000
# Sorting this many fact rows takes about 100 MB.
ROWS_PER_SHARE = 500_000


def _deduplicate_by_key(
    df: DataFrame, key: str, agg_func, order_by: str, *extra_aggs: Column
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name != key])
    deduplicated = df.groupBy(key).agg(
        agg_func(values, order_by).alias("picked"), *extra_aggs
    )
    return deduplicated.select(key, "picked.*", *deduplicated.columns[2:])


def latest_by_key(
    df: DataFrame, key: str, order_by: str = "load_seq", *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest `order_by` per key, plus `extra_aggs` over the key's rows.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    return _deduplicate_by_key(df, key, F.max_by, order_by, *extra_aggs)


def first_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the lowest `order_by` per key."""
    return _deduplicate_by_key(df, key, F.min_by, order_by)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Rebalance a small input by a unique `key` before expensive per-row work.

    A micro-batch is often a single file, which would be processed by a single task. An input with
    at least one partition per core is returned unchanged, so large inputs are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.hint("rebalance", key)


def aggregate_in_buckets(
    df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run `aggregate(df)` in hash buckets of bounded size. Every grouping must include `key`.

    When aggregating strings, structs or arrays, Spark sorts each task's entire input both before
    and after every shuffle. This gains little when keys rarely repeat, so the rows are shuffled
    once, unsorted, into a number of buckets that scales with the row count. Only buckets skewed by
    a hot key still use map-side aggregation. `df` is evaluated more than once and should be
    cached or materialized.
    """
    if df.isStreaming or (row_count := df.count()) <= ROWS_PER_SHARE:
        return aggregate(df)
    num_buckets = max(
        ceil(row_count / ROWS_PER_SHARE),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    bucket_id = F.pmod(F.hash(key), F.lit(num_buckets))
    bucket_sizes = df.groupBy(bucket_id.alias("share")).count()
    skewed_buckets = [
        row.share
        for row in bucket_sizes.filter(
            F.col("count") > 2 * row_count / num_buckets
        ).collect()
    ]
    if not skewed_buckets:
        return aggregate(df.repartition(num_buckets, key))
    is_skewed = bucket_id.isin(skewed_buckets)
    unskewed_result = aggregate(df.filter(~is_skewed).repartition(num_buckets, key))
    return unskewed_result.unionByName(aggregate(df.filter(is_skewed)))


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    Spark broadcasts `lookup` if it is small enough. Otherwise, it splits skewed partitions of `df`
    across multiple tasks, but only if both sides come directly from a shuffle. A lookup table that
    was just aggregated by `keys` would skip its shuffle, so a hash of the keys is added to the
    join keys to force one.
    """
    key_hash = F.expr(f"xxhash64({', '.join(keys)})")
    left, right = (side.withColumn("key_hash", key_hash) for side in (df, lookup))
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def prefilter_by_keys(
    large_df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    key_row_count: int,
    broadcast_limit: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Drop the rows of `large_df` that cannot match `keys_df`, before an exact join.

    If `keys_df` has at most `broadcast_limit` rows, its key hashes are broadcast to filter
    `large_df` without a shuffle; a hash collision only causes a false positive. Above the limit,
    this falls back to a regular shuffled semi join.
    """
    if key_row_count > broadcast_limit:
        return join_skewed_lookup(
            large_df, keys_df.select(*keys).distinct(), *keys, how="left_semi"
        )
    key_hash = F.xxhash64(*keys)
    hashes = F.broadcast(keys_df.select(key_hash.alias("wanted_hash")))
    return large_df.join(hashes, key_hash == F.col("wanted_hash"), "left_semi")


def anti_join_history(
    batch: DataFrame, history: DataFrame, keys: Sequence[str], batch_row_count: int
) -> DataFrame:
    """Return the rows of `batch` whose keys are not in `history`, which may be much larger."""
    existing_keys = prefilter_by_keys(
        history.select(*keys), batch, keys, batch_row_count
    ).distinct()
    return batch.join(existing_keys, list(keys), "left_anti")
