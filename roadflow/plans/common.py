"""Default timestamps and scratch storage helpers shared by the named queries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from roadflow.sources.scratch import scratch_path
from roadflow.sources.warehouse import Warehouse
from roadflow.streaming.replay import ReplaySource
from roadflow.streaming.run import StreamRun

# Fixed timestamps keep query results reproducible. Each can be overridden by a query parameter.
LOAD_TIME = datetime(2025, 4, 10)
STATUS_TIME = datetime(2025, 4, 7)
TRAINING_CUT_OFF = datetime(2025, 4, 4)


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def create_stream_run(spark: SparkSession) -> StreamRun:
    """Create a stream config with a new checkpoint location in the shared scratch directory."""
    return StreamRun(scratch_path(spark, "progress"))


def create_feed(df: DataFrame, order_col: Column, instalments: int = 2) -> ReplaySource:
    """Create a source that replays `df` through a new input directory in shared scratch storage."""
    return ReplaySource(
        df, order_col, scratch_path(df.sparkSession, "inbox"), instalments
    )
