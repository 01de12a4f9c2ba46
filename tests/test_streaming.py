"""Check that streaming views and alerts match batch results despite out-of-order data and crashes."""

import os
import time
from random import Random

import pytest

from roadflow import schemas
from roadflow.plans import streams_sql
from roadflow.sources.inputs import stream_parquet
from roadflow.streaming import alerts, views
from roadflow.streaming.run import StreamRun
from tests.awkward_tables import (
    SCHEMAS,
    generate_edge_case_tables,
    write_rows,
    write_tables,
)
from tests.samples import at, request
from tests.support import assert_matches_sql, assert_rows_equal, failing_write

NUM_BATCHES = 3

# Maps each job to its reference SQL, its source tables and the table it writes last.
JOBS = {
    views.pass_first_deliveries: (
        streams_sql.STREAM_DEDUPE_EVENTS,
        ["queue_messages"],
        "first_deliveries",
    ),
    views.track_hourly_counts: (
        streams_sql.STREAM_HOURLY_COUNTS,
        ["fact_traffic_flow"],
        "hourly_counts",
    ),
    views.track_camera_status: (
        streams_sql.STREAM_CAMERA_STATUS,
        ["detector_results"],
        "camera_status",
    ),
    views.track_camera_sessions: (
        streams_sql.STREAM_CAMERA_SESSIONS,
        ["upload_requests"],
        "camera_sessions",
    ),
    alerts.watch_congestion: (
        streams_sql.STREAM_CONGESTION_ALERTS,
        ["detector_results"],
        "live_congestion_alerts",
    ),
    alerts.watch_stuck_zeros: (
        streams_sql.STREAM_STUCK_ZERO_ALERTS,
        ["detector_results"],
        "recent_results",
    ),
    alerts.watch_unqueued_uploads: (
        streams_sql.STREAM_UNQUEUED_UPLOADS,
        ["upload_requests", "upload_log"],
        "early_publishes",
    ),
}
ORDER_SENSITIVE_JOBS = (views.pass_first_deliveries, alerts.watch_stuck_zeros)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_streaming_output_matches_batch_result(spark, tmp_path, warehouse, run, job):
    reference_sql, sources, last_table = JOBS[job]
    tables = {
        name: rows
        for name, rows in generate_edge_case_tables(seed=2).items()
        if name in sources
    }
    for rows in tables.values():
        if job in ORDER_SENSITIVE_JOBS:
            rows.sort(key=lambda row: row[0])
        else:
            Random(0).shuffle(rows)

    for index in range(NUM_BATCHES):
        for name, rows in tables.items():
            batch_rows = rows[
                len(rows)
                * index
                // NUM_BATCHES : len(rows)
                * (index + 1)
                // NUM_BATCHES
            ]
            write_rows(tmp_path / name / f"{index}.parquet", SCHEMAS[name], batch_rows)
        streams = [
            stream_parquet(spark, str(tmp_path / name), SCHEMAS[name])
            for name in sources
        ]
        if index == 1:
            with failing_write(last_table):
                job(*streams, warehouse, run)
        table = job(*streams, warehouse, run)

    assert_matches_sql(
        table.read(), reference_sql, write_tables(tmp_path / "all", tables)
    )


def test_batch_replayed_after_crash_is_not_written_twice(
    spark, tmp_path, warehouse, run
):
    schema = schemas.record(id=schemas.LONG)
    write_rows(tmp_path / "source" / "0.parquet", schema, [(1,)])
    stream = stream_parquet(spark, str(tmp_path / "source"), schema)
    table = warehouse.table("t")

    def write_then_crash(batch_df, batch):
        table.append(batch_df, batch)
        raise OSError("the machine went down")

    with pytest.raises(Exception, match="went down"):
        run.consume(stream, write_then_crash)
    run.consume(stream, table.append)
    assert table.read().count() == 1

    StreamRun(str(tmp_path / "other-progress")).consume(stream, table.append)
    assert table.read().count() == 2


def test_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    schema = schemas.record(id=schemas.LONG)
    seen_ids = []
    write_rows(tmp_path / "source" / "0.parquet", schema, [(0,)])

    def process_batch(batch_df, batch):
        seen_ids.append(batch_df.first().id)
        if batch.number == 1:
            raise OSError("enough")
        write_rows(tmp_path / "source" / "1.parquet", schema, [(1,)])

    stream = stream_parquet(spark, str(tmp_path / "source"), schema)
    with pytest.raises(Exception, match="enough"):
        StreamRun(str(tmp_path / "progress"), "100 milliseconds").consume(
            stream, process_batch
        )
    assert seen_ids == [0, 1]


def test_late_upload_merges_sessions_across_midnight(spark, tmp_path, warehouse, run):
    for index, hours in enumerate([(-30, 23.5, 25.5), (24.5,)]):
        requests = [
            (int(hour), at(hour), None, b"ab", None, None, "c", None) for hour in hours
        ]
        write_rows(
            tmp_path / "source" / f"{index}.parquet", schemas.UPLOAD_REQUESTS, requests
        )
        stream = stream_parquet(
            spark, str(tmp_path / "source"), schemas.UPLOAD_REQUESTS
        )
        sessions = views.track_camera_sessions(stream, warehouse, run)
    assert_rows_equal(
        sessions.read(),
        [("c", at(-30), at(-30), 1, 2), ("c", at(23.5), at(25.5), 3, 6)],
    )


def test_very_late_upload_rewrites_only_affected_day_partition(
    spark, tmp_path, warehouse, run
):
    files = []
    for index, hours in enumerate([(1, 30, 60), (1.5,)]):
        requests = [request(index, at(hour)) for hour in hours]
        write_rows(
            tmp_path / "source" / f"{index}.parquet", schemas.UPLOAD_REQUESTS, requests
        )
        stream = stream_parquet(
            spark, str(tmp_path / "source"), schemas.UPLOAD_REQUESTS
        )
        files.append(
            set(views.track_camera_sessions(stream, warehouse, run).read().inputFiles())
        )
    assert {file.split("/")[-2] for file in files[0] ^ files[1]} == {
        f"day={at().date()}"
    }


def test_year_old_file_is_ingested_after_restart(spark, tmp_path, warehouse, run):
    schema = schemas.record(id=schemas.LONG)
    table = warehouse.table("t")
    for days_old in (0, 365):
        path = tmp_path / "source" / f"{days_old}.parquet"
        mtime = time.time() - days_old * 86400
        write_rows(path, schema, [(days_old,)])
        os.utime(path, (mtime, mtime))
        run.consume(
            stream_parquet(spark, str(tmp_path / "source"), schema), table.append
        )
    assert_rows_equal(table.read(), [(0,), (365,)])
