"""Range partitioning into evenly sized slices, to avoid skew in window functions.

A window partitioned only by camera would send every row of the busiest camera to one task. Logic
that compares adjacent rows therefore runs in two passes: first within slices of roughly equal size,
regardless of skew across cameras and time, then per camera over the few rows at slice boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_COLUMN = "slice_no"


def assign_range_slices(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition by `order_cols` and add the non-decreasing partition ID as `SLICE_COLUMN`.

    Spark resamples the range boundaries on each evaluation. A plan must therefore read the result
    through only one branch, and its output must not depend on where the boundaries fall.
    """
    return df.repartitionByRange(*order_cols).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )
