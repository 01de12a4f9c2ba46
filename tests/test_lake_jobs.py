"""Tests for jobs that read, export or delete images, and for repair and failure-cause jobs."""

import hashlib
import json
import re
from itertools import product
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from roadflow import schemas
from roadflow.detectors.stand_in import stand_in_detector
from roadflow.jobs import repairs, training, validation
from roadflow.jobs.lake import expire_images
from roadflow.jobs.maintenance import recount_images
from roadflow.jobs.pictures import export_pictures
from roadflow.operators.lake import iter_image_ranges
from roadflow.plans import loading, loading_sql, quality_sql, reports, reports_sql
from roadflow.plans.common_sql import (
    IMAGES,
    ROAD_USERS,
    SCORED_LAKE,
    count_classes,
    uri_part,
)
from roadflow.sources.inputs import Tables, create_local_dataframe
from roadflow.sources.lake import Lake, Landing
from roadflow.sources.table import Table
from tests.awkward_tables import write_tables
from tests.samples import (
    BASE_DATE,
    at,
    frame,
    make_lake_df,
    message,
    make_image,
    request,
    result,
    make_small_star_schema,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    failing_write,
    list_parquet_files,
)


@pytest.fixture
def shuffled_columns(capsys):
    """Collect the names of the columns shuffled by any plan that is written to Parquet."""
    column_names = set()
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        writer._df.explain("formatted")
        for exchange_input in re.findall(
            r"\) Exchange\nInput .*", capsys.readouterr().out
        ):
            column_names.update(re.findall(r"(\w+)#", exchange_input))
        original_write(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield column_names


def test_requested_keys_are_split_into_ranges_within_broadcast_limit(
    scattered, monkeypatch
):
    monkeypatch.setattr("roadflow.operators.lake.MAX_BROADCAST_KEYS", 20)
    lake_df = make_lake_df(scattered, **{f"k{n:02d}": b"" for n in range(60)})
    requested_df = lake_df.filter("s3_key < 'k45'")
    ranges = [
        sorted(range_df.collect())
        for range_df in iter_image_ranges(
            requested_df.union(requested_df.limit(3)), lake_df
        )
    ]
    assert max(map(len, ranges)) <= 20 and sum(ranges, []) == requested_df.collect()


@pytest.mark.parametrize("unwanted", [0, 30])
def test_keys_missing_from_lake_add_no_ranges(scattered, monkeypatch, unwanted):
    monkeypatch.setattr("roadflow.operators.lake.MAX_BROADCAST_KEYS", 20)
    requested_df = make_lake_df(scattered, **{f"k{n:02d}": b"" for n in range(60)})
    stored_df = requested_df.filter("s3_key LIKE '%7'")
    unrequested_df = make_lake_df(
        scattered, **{f"k{n:02d}x": b"" for n in range(unwanted)}
    )
    (range_df,) = iter_image_ranges(requested_df, stored_df.union(unrequested_df))
    assert_rows_equal(range_df, stored_df.collect())


def test_batch_above_broadcast_limit_does_not_shuffle_images(
    scattered, folders, monkeypatch, shuffled_columns
):
    monkeypatch.setattr("roadflow.operators.lake.MAX_BROADCAST_KEYS", 700)
    facts_df = loading.process_queue(scattered, folders["generated"]).drop(
        "inference_time_ms"
    )
    assert_matches_sql(facts_df, loading_sql.LOADED_FACTS, folders["generated"])
    assert "s3_key" in shuffled_columns and "content" not in shuffled_columns


def test_upload_validation_above_camera_broadcast_limit_does_not_shuffle_images(
    scattered, folders, warehouse, monkeypatch, shuffled_columns
):
    monkeypatch.setattr("roadflow.operators.quality._BROADCAST_CAMERAS", 1)
    tables = Tables(scattered, folders["awkward"])
    violations_df = validation.validate_uploads(
        warehouse, tables.upload_requests, tables.cameras
    )
    assert_matches_sql(violations_df, quality_sql.VALIDATE_UPLOADS, folders["awkward"])
    assert "camera_id" in shuffled_columns and "image_data" not in shuffled_columns


def test_recount_scores_only_images_with_facts(spark):
    detector_calls = spark.sparkContext.accumulator(0)
    star = make_small_star_schema(spark)
    lake_df = make_lake_df(
        spark, e1=make_image(2), e2=make_image(3), stray=make_image(5)
    )

    def make_detector():
        return lambda content: detector_calls.add(1) or [2]

    recounts_df = recount_images(
        star.facts.filter("event_id != 'e2'"), star.images, lake_df, make_detector
    )
    assert_rows_equal(recounts_df.select("image_id", "car"), [("i-e1", 1)])
    assert detector_calls.value == 1


@pytest.mark.parametrize("tables", ["generated", "awkward"])
def test_calibration_rules_match_or_beat_grid_search(spark, warehouse, folders, tables):
    observations = connect_duckdb(folders[tables]).sql(
        f"""SELECT camera_id, vehicle_type_id, list((n, {count_classes("classes", "class_id")}))
            FROM (SELECT event_id, image_id, camera_id, vehicle_type_id, max(vehicle_count) AS n
                  FROM fact_traffic_flow GROUP BY ALL)
            JOIN {ROAD_USERS} USING (vehicle_type_id) JOIN {IMAGES} USING (image_id)
            JOIN {SCORED_LAKE}
            ON bucket = {uri_part("s3_uri", 1)} AND s3_key = {uri_part("s3_uri", 2)}
            WHERE classes IS NOT NULL GROUP BY ALL"""
    )
    pairs_by_group = {row[:2]: row[2] for row in observations.fetchall()}
    inputs = Tables(spark, folders[tables])
    recounts_df = recount_images(
        inputs.facts, inputs.images, inputs.lake_objects, stand_in_detector
    )
    rules = training.write_calibration_rules(
        warehouse, inputs.facts, recounts_df
    ).collect()

    def squared_error(group: tuple, factor: int, delta: int) -> int:
        return sum(
            (max(0, n * factor // 100 + delta) - recount) ** 2
            for n, recount in pairs_by_group[group]
        )

    written_df = warehouse.table("calibration_rules").read().dropna()
    assert len(rules) == len(pairs_by_group) == written_df.count() > 0
    for rule in rules:
        pairs, grid = pairs_by_group[rule[:2]], product(range(0, 201, 10), range(-2, 3))
        assert (rule.observations, rule.raw_error) == (
            len(pairs),
            sum((n - r) ** 2 for n, r in pairs),
        )
        assert rule.fitted_error == squared_error(
            rule[:2], rule.factor_pct, rule.count_delta
        )
        assert rule.fitted_error <= min(
            rule.raw_error, *(squared_error(rule[:2], *candidate) for candidate in grid)
        )


def test_image_expiry_keeps_queued_images_recovers_from_crash_and_is_idempotent(
    spark, tmp_path, warehouse
):
    lake = Lake(spark, str(tmp_path / "lake"))
    deletions_table = warehouse.table("deleted_images")
    old_df = make_lake_df(spark, e1=b"old", queued=b"q", by_uri=b"u", blank=None)
    recent_df = create_local_dataframe(
        spark, [("e1", "other", b"new", None, at(1))], schemas.LAKE_OBJECTS
    )
    lake.table.append(old_df.union(recent_df))
    messages = [message(1, "queued", s3_uri=None), message(2, "by_uri", bucket=None)]
    args = (
        lake,
        create_local_dataframe(spark, messages, schemas.QUEUE_MESSAGES),
        make_small_star_schema(spark).images,
    )

    with failing_write("lake"):
        expire_images(*args, deletions_table, at(1))
    assert lake.read().count() == 5
    expire_images(*args, deletions_table, at(1))
    remaining_files = list_parquet_files(lake.table.path)
    expire_images(*args, deletions_table, at(1))

    assert list_parquet_files(lake.table.path) == remaining_files
    on_disk_df = spark.read.parquet(*map(str, remaining_files)).select("content")
    assert_rows_equal(on_disk_df, [(b"q",), (b"u",), (b"new",)])
    assert_rows_equal(
        deletions_table.read(), [("b", "e1", 3, "i-e1"), ("b", "blank", 0, None)]
    )


def test_exports_accumulate_without_duplicates_and_index_failed_images(spark, tmp_path):
    star = make_small_star_schema(spark)
    export_dir = tmp_path / "for checking"
    lake_df = make_lake_df(
        spark, e1=make_image(2), e2=b"torn", e3=None, e4=make_image(7)
    )
    export_pictures(star, lake_df, str(export_dir), image_id="i-e4")
    for _ in range(2):
        export_pictures(star, lake_df, str(export_dir), camera_id="north")

    index = {
        row.image_id: row
        for row in Table(spark, f"{export_dir}/index").read().collect()
    }
    statuses = [index[f"i-e{n}"].status for n in range(1, 5)]
    assert (
        statuses == ["saved", "undecodable", "unavailable", "saved"] and len(index) == 4
    )
    assert len(list(export_dir.rglob("*.jpg"))) == 2
    entry = index["i-e1"]
    assert (export_dir / entry.file_name).read_bytes() == make_image(2)
    assert entry.file_sha256 == hashlib.sha256(make_image(2)).hexdigest()
    assert (entry.location, entry.congestion_level, dict(entry.counts)["Car"]) == (
        "north road",
        "High",
        10,
    )


def test_large_export_shuffles_no_aggregation_buffers_and_materializes_entries_only_twice(
    spark, folders, tmp_path, monkeypatch, shuffled_columns
):
    monkeypatch.setattr("roadflow.operators.keys.ROWS_PER_SHARE", 5000)
    monkeypatch.setattr(
        "roadflow.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    entries_df = reports.export_frame_pictures(spark, folders["generated"]).drop(
        "file_name"
    )
    assert_matches_sql(entries_df, reports_sql.EXPORTED_PICTURES, folders["generated"])
    stored_row_count = sum(
        pq.read_metadata(file).num_rows for file in list_parquet_files(tmp_path)
    )
    (lake_image_count,) = (
        connect_duckdb(folders["generated"])
        .execute(
            f"""SELECT count(DISTINCT image_id) FROM ({reports_sql.EXPORTED_PICTURES})
                WHERE s3_uri IN (SELECT 's3://' || bucket || '/' || s3_key FROM lake_objects)"""
        )
        .fetchone()
    )
    assert stored_row_count == 2 * entries_df.count() + lake_image_count
    assert "vehicle_count" in shuffled_columns and "buf" not in shuffled_columns


def test_object_shared_by_more_images_than_range_limit_is_exported_for_each(
    scattered, tmp_path, monkeypatch
):
    monkeypatch.setattr("roadflow.operators.lake.MAX_BROADCAST_KEYS", 20)
    monkeypatch.setattr("roadflow.operators.keys.ROWS_PER_SHARE", 50)
    frames = [frame(f"e{n}", "north", BASE_DATE, [n]) for n in range(30)]
    frames += [frame("e1", "south", BASE_DATE, [1, 2])] * 200
    images = [
        (n, f"i-e{n}", "x.jpg", "s3://b/same", 5, "image/jpeg", BASE_DATE)
        for n in range(30)
    ]
    star = make_small_star_schema(scattered)._replace(
        facts=create_local_dataframe(scattered, sum(frames, []), schemas.FACTS),
        images=create_local_dataframe(scattered, images, schemas.IMAGES),
    )
    entries_df = export_pictures(
        star, make_lake_df(scattered, same=make_image(2)), str(tmp_path)
    )
    assert_rows_equal(
        entries_df.select("camera_id", "image_id", "total_vehicles", "status"),
        [
            ("south", "i-e1", 600, "saved"),
            *[("north", f"i-e{n}", n, "saved") for n in range(30)],
        ],
    )
    assert [file.read_bytes() for file in tmp_path.rglob("*.jpg")] == [
        make_image(2)
    ] * 30


def test_unpublished_upload_is_requeued_once_and_gets_success_receipt(spark, tmp_path):
    requests_df = create_local_dataframe(
        spark, [request(n, BASE_DATE) for n in (1, 2, 3)], schemas.UPLOAD_REQUESTS
    )
    steps = [
        (1, "store", True),
        (1, "publish", False),
        (2, "store", True),
        (2, "publish", True),
    ]
    log_df = create_local_dataframe(
        spark,
        [(*step, f"i{step[0]}", None, BASE_DATE) for step in steps],
        schemas.UPLOAD_LOG,
    )
    landing = Landing.under(spark, str(tmp_path))
    with failing_write("receipts"):
        repairs.requeue_stored_uploads(
            requests_df, log_df, landing.queue, landing.receipts
        )
    (published,) = landing.queue.read().collect()
    for _ in range(2):
        repairs.requeue_stored_uploads(
            requests_df, log_df, landing.queue, landing.receipts
        )

    assert (
        landing.queue.read().collect() == [published]
        and len(json.loads(published.body)) == 12
    )
    assert_rows_equal(
        landing.receipts.read().select("request_id", "image_id", "status"),
        [(1, "i1", "SUCCESS")],
    )
    assert not landing.lake.table.exists()


def test_failure_causes_are_recorded_once_and_included_in_receipts(
    spark, tmp_path, warehouse
):
    rows_by_table = {
        "upload_requests": [request(1, BASE_DATE)],
        "upload_log": [
            (1, "store", False, "i1", "disk full", at(hour)) for hour in (2, 1)
        ],
        "queue_messages": [message(5, "gone")],
        "lake_objects": [],
        "detector_results": [result(7, 0, at(3), error="")],
    }
    tables = Tables(spark, write_tables(tmp_path / "tables", rows_by_table))
    for _ in range(2):
        causes_df = repairs.record_failure_causes(warehouse, tables, stand_in_detector)
    assert_rows_equal(
        causes_df,
        [
            ("store", 1, "i1", "disk full", "c", at(1)),
            ("load", 5, "i-gone", "missing", "north", at(9)),
            ("detect", 7, "i-e7", "", "c", at(3)),
        ],
    )
    assert "disk full" in warehouse.table("failed_receipts").read().first().message
