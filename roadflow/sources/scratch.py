"""Scratch storage for intermediate results, in a shared directory so they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from roadflow.sources.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], tuple[Folder, str]] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured on a cluster. Only local mode falls back to a temporary directory, which
    is deleted when the process exits.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="roadflow-")
        atexit.register(shutil.rmtree, path, ignore_errors=True)
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    return path


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch directory."""
    key = (spark.sparkContext.applicationId, shared_folder(spark))
    if key not in _run_folders:
        shared_dir = Folder(spark, key[1])
        _run_folders[key] = (shared_dir, shared_dir.fresh_name("roadflow"))
    shared_dir, run_dir = _run_folders[key]
    return f"{shared_dir.path}/{shared_dir.fresh_name(f'{run_dir}/{label}')}"


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch data. Call only once nothing reads from it any more."""
    for key in [
        key for key in _run_folders if key[0] == spark.sparkContext.applicationId
    ]:
        shared_dir, run_dir = _run_folders.pop(key)
        shared_dir.discard(run_dir)


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write `df` to a scratch table and read it back, so later joins have accurate size stats."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def union_sequentially(dfs: Iterable[DataFrame], label: str) -> DataFrame:
    """Union one or more DataFrames. Multiple inputs are written to scratch tables one at a time,
    so their broadcasts do not have to fit in memory together."""
    dfs = iter(dfs)
    first_df, second_df = next(dfs), next(dfs, None)
    if second_df is None:
        return first_df
    spark, paths = first_df.sparkSession, []
    for df in chain([first_df, second_df], dfs):
        paths.append(scratch_path(spark, label))
        df.write.parquet(paths[-1])
    return spark.read.schema(first_df.schema).parquet(*paths)


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint so multiple branches or iterations can reuse it."""
    spark = df.sparkSession
    shared_path = Folder(spark, shared_folder(spark)).qualified_path()
    if not f"{spark.sparkContext.getCheckpointDir()}/".startswith(f"{shared_path}/"):
        spark.sparkContext.setCheckpointDir(shared_path)
    return df.checkpoint()
