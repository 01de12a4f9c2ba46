"""Tests for tables, the queue and scratch storage: atomicity, idempotency and safe deletion."""

import os
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.sources import scratch
from roadflow.sources.external import kafka_to_queue_messages, read_bucket_objects
from roadflow.sources.folder import Folder
from roadflow.sources.inputs import create_local_dataframe
from roadflow.sources.lake import Lake
from roadflow.sources.queue import Queue
from roadflow.sources.table import Batch, Dimension, Partitioning, Table
from roadflow.sources.warehouse import Warehouse
from tests.samples import make_lake_df, message
from tests.support import assert_rows_equal, failing_write, list_parquet_files


@pytest.fixture
def open_table(spark, tmp_path):
    partitioning = Partitioning("tens", F.expr("id div 10"))
    return lambda: Table(
        spark, str(tmp_path / "a table"), schemas.record(id=schemas.LONG), partitioning
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def test_empty_table_persists_schema(spark, open_table):
    table = open_table()
    table.create()
    reloaded_df = Table(spark, table.path).read()
    assert reloaded_df.dtypes == [("id", "bigint")] and reloaded_df.isEmpty()


def test_batch_append_is_idempotent_across_restarts(spark, open_table):
    for batch in (
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b", 0),
    ):
        open_table().append(spark.range(1), batch)
    assert ids(open_table().read()) == [0, 0, 0]


def test_failed_overwrite_preserves_previous_version(spark, open_table):
    table = open_table()
    table.append(spark.range(3))
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('bad row'), id) AS id")
        )
    with failing_write("a table"):
        table.replace(spark.range(5, 9))
    assert ids(open_table().read()) == [0, 1, 2]


def test_readers_keep_snapshot_when_table_is_overwritten_from_itself(spark, open_table):
    table = open_table()
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 50 AS id"))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [50, 51])


def test_merge_rewrites_only_affected_partitions(spark, open_table):
    table = open_table()
    table.append(spark.range(8, 12))
    table.merge(spark.range(11, 13), lambda combined_df: combined_df.distinct())
    assert ids(table.read()) == [8, 9, 10, 11, 12]
    assert ids(table.read(["0"])) == [8, 9]
    assert [Path(path).name for path in table.superseded()] == ["tens=1"]


@pytest.mark.parametrize("declared", [True, False])
def test_compaction_rewrites_only_fragmented_partitions_and_keeps_batch_ids(
    spark, open_table, declared
):
    table = open_table()
    for batch_id, value in enumerate((1, 2, 3, 10)):
        table.append(spark.range(value, value + 1), Batch("stream", batch_id))
    (table if declared else Table(spark, table.path)).compact(max_writes=2)
    assert ids(table.read(["0"])) == [1, 2, 3]
    assert ids(table.read()) == [1, 2, 3, 10] and len(table.read().inputFiles()) == 2
    assert len(table.superseded()) == 3 and table.has(Batch("stream", 3))


def test_purge_keeps_files_written_by_other_runs(spark, open_table):
    open_table().append(spark.range(1))
    existing_files = list_parquet_files(open_table().path)
    table = open_table()
    table.replace(spark.range(1, 2))
    table.replace(spark.range(2, 3))
    table.purge()
    assert (
        existing_files < list_parquet_files(table.path) and len(table.superseded()) == 1
    )
    assert ids(table.read()) == [2]


def test_folder_refuses_to_delete_paths_it_does_not_own(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    for name in ("precious", "", "."):
        with pytest.raises(PermissionError):
            Folder(spark, str(tmp_path)).discard(name)
    assert (tmp_path / "precious").exists()


def test_concurrent_write_conflict_is_detected(spark, open_table):
    table, original_write = open_table(), Table._write

    def write_with_conflict(self, df, schema):
        if self is table:
            open_table().append(spark.range(1))
        return original_write(self, df, schema)

    with mock.patch.object(Table, "_write", write_with_conflict), pytest.raises(
        FileExistsError
    ):
        table.append(spark.range(5, 6))
    assert ids(table.read()) == [0]


def test_upsert_assigns_higher_load_seq_than_imported_rows(spark, tmp_path):
    schema = schemas.record(load_seq=schemas.LONG, id=schemas.LONG)
    dimension = Dimension(spark, str(tmp_path / "dimension"), schema)
    dimension.upsert(spark.range(1))
    dimension.append(create_local_dataframe(spark, [(70, 0)], schema))
    dimension.upsert(spark.range(1))
    dimension.upsert(spark.range(1))
    assert_rows_equal(dimension.read(), [(1, 0), (70, 0), (71, 0), (72, 0)])


def test_queue_publish_is_idempotent_by_name(spark, tmp_path):
    queue = Queue(spark, str(tmp_path / "queue"))
    for seq, name in enumerate(["first", "first", "second"]):
        queue.publish(
            create_local_dataframe(spark, [message(seq, "e")], schemas.QUEUE_MESSAGES),
            name,
        )
    assert_rows_equal(queue.read().select("delivery_seq"), [(0,), (2,)])


def test_lake_reads_only_day_partitions_of_requested_keys(spark, tmp_path):
    keys = ["uploads/2026/01/05/a", "uploads/2026/01/06/b", "scans/c"]
    objects_df = make_lake_df(spark, **dict.fromkeys(keys, b""))
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.table.append(objects_df)
    requested_df = objects_df.filter(F.col("s3_key") != keys[1])
    assert_rows_equal(lake.read(requested_df), requested_df.collect())
    assert lake.read().count() == 3


def test_bucket_image_files_are_read_as_lake_objects(spark, tmp_path):
    image_path = tmp_path / "my bucket" / "uploads" / "a=1" / "ü 5%.jpg"
    image_path.parent.mkdir(parents=True)
    image_path.write_bytes(b"pixels")
    os.utime(image_path, (3600, 3600))
    assert_rows_equal(
        read_bucket_objects(spark, str(tmp_path / "my bucket"), "b"),
        [("uploads/a=1/ü 5%.jpg", "b", b"pixels", None, datetime(1970, 1, 1, 1))],
    )


def test_kafka_records_become_messages_with_strictly_increasing_delivery_seq(spark):
    records_df = spark.range(4).selectExpr(
        "id div 2 AS offset",
        "int(id % 2) AS partition",
        "timestamp(0) timestamp",
        "X'7B' value",
    )
    rows = kafka_to_queue_messages(records_df).collect()
    assert [row.delivery_seq for row in rows] == sorted(
        {row.delivery_seq for row in rows}
    )
    assert {row[1:] for row in rows} == {(datetime(1970, 1, 1), b"{")}


def test_opening_nonexistent_warehouse_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse.existing(spark, str(tmp_path / "nowhere"))


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize(spark.range(3), "x").inputFiles()
    )
    assert scratch.truncate_lineage(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)
