"""Exact percentiles and medians without collecting a group's rows into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values are ranked in blocks of 2 ** 12 consecutive integers.
_BLOCK_BITS = 12


def build_histogram(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return one row per group and distinct value, with its row count as `weight`."""
    return df.groupBy(*keys, value_column).agg(F.count("*").alias("weight"))


def _cumulative_weight(keys: Sequence[str], order_by: str) -> Column:
    window = Window.partitionBy(*keys).orderBy(order_by)
    return F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def nearest_rank_percentiles(
    histogram: DataFrame, key: str, value_column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each key's `size` and the integer values at rank `ceil(percent * size / 100)`.

    `histogram` comes from `build_histogram`. A coarser histogram first finds the blocks of values
    that contain the target ranks, and only those blocks are sorted. This avoids sorting a whole
    group, even when all of its values are distinct.
    """
    histogram = histogram.withColumn("block", F.shiftright(value_column, _BLOCK_BITS))
    ranks = {
        name: f"({percent} * size + 99) div 100"
        for name, percent in percentiles.items()
    }
    rank_conditions = [
        f"{rank} BETWEEN before + 1 AND before + weight" for rank in ranks.values()
    ]
    target_blocks = (
        histogram.groupBy(key, "block")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("before", _cumulative_weight([key], "block") - F.col("weight"))
        .withColumn("size", F.sum("weight").over(Window.partitionBy(key)))
        .filter(" OR ".join(rank_conditions))
        .drop("weight")
    )
    percentile_aggs = [
        F.expr(f"min(if(reached >= {r}, {value_column}, NULL)) {name}")
        for name, r in ranks.items()
    ]
    return (
        histogram.join(target_blocks, [key, "block"])
        .withColumn(
            "reached",
            F.col("before") + _cumulative_weight([key, "block"], value_column),
        )
        .groupBy(key, "size")
        .agg(*percentile_aggs)
    )


def with_median(
    histogram: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add each group's median to a histogram of low-cardinality values, such as totals."""
    group_window = Window.partitionBy(*keys)
    ranked = histogram.withColumns(
        {
            "reached": _cumulative_weight(keys, value_column),
            "size": F.sum("weight").over(group_window),
        }
    )
    lower_median = F.min(
        F.when(F.expr("2 * reached >= size"), F.col(value_column))
    ).over(group_window)
    upper_median = F.min(
        F.when(F.expr("2 * reached > size"), F.col(value_column))
    ).over(group_window)
    return ranked.withColumn(output_column, (lower_median + upper_median) / 2).drop(
        "reached", "size"
    )
