"""Tests for warehouse maintenance jobs: the scope of their changes and their idempotency."""

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from roadflow import schemas
from roadflow.detectors.stand_in import stand_in_detector
from roadflow.jobs import alerts, maintenance, rollups, setup, validation
from roadflow.operators.dimensions import get_current_cameras
from roadflow.plans import maintenance as plans
from roadflow.plans.maintenance_sql import EXACT_DISTINCT_FRAMES
from roadflow.sources.inputs import Tables, create_local_dataframe
from roadflow.sources.table import Batch
from roadflow.sources.warehouse import Warehouse
from tests.samples import (
    LOAD_TIME,
    at,
    make_facts_df,
    frame,
    make_lake_df,
    make_image,
    make_small_star_schema,
)
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    failing_write,
    list_parquet_files,
)


@pytest.fixture
def star(spark, warehouse):
    star = make_small_star_schema(spark)
    setup.import_star_schema(warehouse, star)
    return star


def test_rerunning_setup_keeps_facts_and_adds_no_duplicates(spark, warehouse):
    star = make_small_star_schema(spark)
    setup.create_warehouse(warehouse, star.cameras, LOAD_TIME)
    assert [df.count() for df in warehouse.star()] == [0, 0, 3, 6]
    setup.import_facts(warehouse, star.facts)
    setup.create_warehouse(warehouse, star.cameras, at(99))
    assert [df.count() for df in warehouse.star()] == [30, 0, 3, 6]


def test_camera_upsert_is_idempotent_and_quarantines_invalid_updates(
    spark, warehouse, star
):
    rows = [
        (1, "north", "moved", 3.0, 4.0),
        (2, "north", "lost", 0.0, 0.0),
        (3, "", "x", 1.0, 1.0),
    ]
    for _ in range(2):
        updates_df = create_local_dataframe(spark, rows, schemas.CAMERA_UPDATES)
        maintenance.upsert_cameras(warehouse, updates_df, LOAD_TIME, Batch("monday"))
    assert warehouse.cameras.read().count() == 4
    assert ("north", "moved") in get_current_cameras(
        warehouse.cameras.read(), "location"
    ).collect()
    assert_rows_equal(
        warehouse.table("rejected_camera_updates")
        .read()
        .select("update_seq", "reason"),
        [(2, "bad_coordinates"), (3, "no_camera")],
    )


def test_in_place_compaction_and_deduplication_are_idempotent(warehouse, star):
    warehouse.images.upsert(star.images)
    warehouse.facts.append(warehouse.facts.read())
    for _ in range(2):
        maintenance.compact_image_dimension(warehouse.images.read(), warehouse.images)
        maintenance.deduplicate_facts(warehouse.facts.read(), warehouse.facts)
        assert warehouse.images.read().count() == 6
        assert_rows_equal(
            warehouse.facts.read().select(*schemas.FACTS.names), star.facts.collect()
        )


def test_facts_are_partitioned_by_month_and_sorted_by_camera_time_and_type(
    spark, warehouse, folders
):
    setup.import_facts(warehouse, Tables(spark, folders["awkward"]).facts)
    for file in list_parquet_files(warehouse.facts.path):
        rows = pq.ParquetFile(file).read().to_pylist()
        sort_keys = [
            (row["camera_id"], row["captured_at"], row["vehicle_type_id"])
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
        assert {f"capture_month={key[1]:%Y%m}" for key in sort_keys} == {
            file.parent.name
        }


def test_single_day_read_prunes_to_one_month_partition(spark, warehouse):
    days = [
        datetime(2025, 11, 30),
        datetime(2025, 12, 30),
        datetime(2025, 12, 31),
        datetime(2026, 1, 1),
    ]
    setup.import_facts(
        warehouse, make_facts_df(spark, *[frame("e", "c", day, [1]) for day in days])
    )
    one_day_df = warehouse.facts_between(days[2], days[3])
    assert_rows_equal(one_day_df.select("captured_at"), [(days[2],)])
    assert {file.split("/")[-2] for file in one_day_df.inputFiles()} == {
        "capture_month=202512"
    }
    assert [
        warehouse.facts_between(*bounds).count()
        for bounds in ((None, days[1]), (days[1], None))
    ] == [1, 3]


def test_stored_events_lookup_does_not_rescan_old_facts(spark, warehouse, star):
    assert warehouse.stored_events().count() == 6
    new_rows = (
        warehouse.facts.read().filter("event_id < 'e3'").replace("e1", "e7").collect()
    )
    # Corrupt the existing files so that any attempt to read them again fails.
    for file in list_parquet_files(warehouse.facts.path):
        file.write_bytes(b"garbled")
    warehouse.facts.append(
        create_local_dataframe(spark, new_rows, schemas.STORED_FACTS)
    )
    assert (
        warehouse.stored_events().count()
        == warehouse.stored_events().distinct().count()
        == 7
    )


def test_fact_expiry_modifies_only_partitions_with_expired_rows(spark, warehouse):
    days = [datetime(2025, 11, 30), datetime(2025, 12, 9), datetime(2025, 12, 10), at()]
    setup.import_facts(
        warehouse, make_facts_df(spark, *[frame("e", "c", day, 1) for day in days])
    )
    january_files = {
        file
        for file in list_parquet_files(warehouse.facts.path)
        if "=202601" in str(file)
    }

    assert_rows_equal(
        maintenance.expire_facts(warehouse.facts, days[2]), [(202511, 5), (202512, 5)]
    )
    warehouse.facts.purge()
    remaining_files = list_parquet_files(warehouse.facts.path)
    assert january_files < remaining_files and not any(
        "=202511" in str(file) for file in remaining_files
    )
    assert_rows_equal(
        warehouse.facts.read().select("captured_at").distinct(),
        [(days[2],), (days[3],)],
    )

    assert maintenance.expire_facts(warehouse.facts, days[2]).isEmpty()
    assert list_parquet_files(warehouse.facts.path) == remaining_files


def test_rescoring_replaces_only_frames_with_decodable_images(spark, warehouse, star):
    warehouse.facts.append(warehouse.facts.read().filter("event_id = 'e1'"))
    lake_df = make_lake_df(spark, e1=make_image(5, 5, 0), e2=b"\xff\xd8torn")
    for _ in range(2):
        maintenance.rescore_stored_frames(
            warehouse.facts, star.images, lake_df, stand_in_detector
        )
        facts_df = warehouse.facts.read().select(*schemas.FACTS.names)
        assert_rows_equal(
            facts_df.filter("event_id != 'e1'"),
            star.facts.filter("event_id != 'e1'").collect(),
        )
        assert_rows_equal(
            facts_df.filter("event_id = 'e1'").drop("inference_time_ms"),
            [row[:-1] for row in frame("e1", "north", at(8), [0, 0, 2, 0, 1])],
        )


def test_rescoring_scans_facts_once_to_find_frames_and_once_to_rewrite(
    spark, tmp_path, written_plans
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    warehouse = Warehouse(session, str(tmp_path))
    star = make_small_star_schema(session)
    setup.import_facts(warehouse, star.facts)
    lake_df = make_lake_df(session, e1=make_image(5))
    maintenance.rescore_stored_frames(
        warehouse.facts, star.images, lake_df, stand_in_detector
    )
    scans = re.findall(r"FileScan .*", "".join(written_plans))
    assert sum(warehouse.facts.path in scan for scan in scans) == 2


@pytest.mark.parametrize(("limit", "broadcasts"), [(3, True), (2, False)])
def test_rescoring_handles_edge_cases_identically_with_broadcast_and_sort_merge_joins(
    scattered, tmp_path, monkeypatch, written_plans, limit, broadcasts
):
    def make_image_frame(image_id, *frame_args):
        return [(*row[:6], image_id, row[7]) for row in frame(*frame_args)]

    monkeypatch.setattr("roadflow.jobs.maintenance._BROADCAST_IMAGES", limit)
    duplicated_frame = make_image_frame("a", "twice", "c", at(), [1, 0, 0, 0, 0, 2]) * 2
    later_frame = make_image_frame("a", "later", "c", at(999), 4)
    unchanged_frames = [
        make_image_frame("a", None, "c", at(), 5),
        *[
            make_image_frame(image_id, "e", "c", at(), 6)
            for image_id in (None, "moved", "no-uri", "lost", "new")
        ],
    ]
    image_uris = [
        ("a", "s3://b/gone"),
        ("a", "s3://b/a"),
        ("moved", "s3://b/a"),
        ("moved", "s3://b/gone"),
        ("no-uri", None),
        ("lost", "s3://b/lost"),
        (None, "s3://b/a"),
    ]
    image_rows = [
        (n, image_id, "", uri, 1, "", at())
        for n, (image_id, uri) in enumerate(image_uris)
    ]
    warehouse = Warehouse(scattered, str(tmp_path))
    setup.import_facts(
        warehouse,
        make_facts_df(scattered, duplicated_frame, later_frame, *unchanged_frames),
    )

    rescored_df = maintenance.rescore_stored_frames(
        warehouse.facts,
        create_local_dataframe(scattered, image_rows * 2, schemas.IMAGES),
        make_lake_df(scattered, a=make_image(2), lost=None),
        stand_in_detector,
    )
    assert ("Broadcast" in written_plans[-1]) == broadcasts
    assert ("SortMergeJoin" in written_plans[-1]) != broadcasts
    expected = [("twice", at(), 3), ("later", at(999), 4), (None, at(), 5)]
    assert_rows_equal(
        rescored_df.select("event_id", "captured_at", "old_total"), expected
    )
    new_frames = [
        make_image_frame("a", event_id, "c", captured_at, 1)
        for event_id, captured_at, _ in expected
    ]
    assert_rows_equal(
        warehouse.facts.read().select(*schemas.FACTS.names[:-1]),
        [row[:-1] for rows in unchanged_frames + new_frames for row in rows],
    )


@pytest.mark.parametrize("rebuild_after_the_crash", [False, True])
def test_incremental_rollup_matches_full_rebuild_after_replayed_batches(
    spark, warehouse, rebuild_after_the_crash
):
    old_frames = [frame("a", "c", at(8), 20), frame("b", "c", at(50), 50)]
    new_frames = [frame("late", "c", at(8.5), 3), frame("next", "c", at(99), 3)]
    boxes = [{"class_id": 2, "confidence": 0.5}] * 3
    result_rows = [
        (result_seq, event_id, "i", "c", captured_at, boxes, 1, None, at())
        for result_seq, [(event_id, captured_at, *_), *_] in enumerate(
            old_frames + new_frames
        )
    ]
    results_df = create_local_dataframe(spark, result_rows, schemas.DETECTOR_RESULTS)
    facts_df = make_facts_df(spark, *old_frames)

    rollups.build_hourly_rollup(warehouse, facts_df)
    with failing_write("hourly_camera_rollup"):
        rollups.update_hourly_rollup(warehouse, results_df, facts_df, Batch("first"))
    if rebuild_after_the_crash:
        rollups.build_hourly_rollup(warehouse, facts_df)
    changes = [("c", at(8), 1, 20, 2, 23), ("c", at(99), 0, 0, 1, 3)]
    for batch_name, expected in (
        ("first", changes),
        ("first", changes),
        ("second", []),
    ):
        assert_rows_equal(
            rollups.update_hourly_rollup(
                warehouse, results_df, facts_df, Batch(batch_name)
            ),
            expected,
        )

    merged_rows = rollups.hourly_rollup_table(warehouse).read().collect()
    assert_rows_equal(rollups.build_hourly_rollup(warehouse, facts_df), merged_rows)
    rollups.update_hourly_rollup(warehouse, results_df, facts_df, Batch("first"))
    assert_rows_equal(rollups.hourly_rollup_table(warehouse).read(), merged_rows)
    assert_rows_equal(
        rollups.build_hourly_rollup(
            warehouse, make_facts_df(spark, *old_frames, *new_frames)
        ),
        merged_rows,
    )


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
def test_sketches_estimate_distinct_frames_at_every_grain(spark, folders, tables):
    exact_rows = connect_duckdb(folders[tables]).sql(EXACT_DISTINCT_FRAMES).fetchall()
    exact_counts = {row[:4]: row[4] for row in exact_rows}
    estimates = plans.approx_distinct_frames(spark, folders[tables]).collect()
    assert len(estimates) == len(exact_counts)
    for *group, estimate in estimates:
        assert estimate == pytest.approx(exact_counts[tuple(group)], rel=0.05, abs=2)


def test_validation_routes_each_row_to_either_clean_or_quarantine(
    spark, warehouse, folders
):
    tables = Tables(spark, folders["awkward"])
    upload_violations_df = validation.validate_uploads(
        warehouse, tables.upload_requests, tables.cameras
    )
    fact_violations_df = validation.validate_facts(
        warehouse, tables.facts, tables.vehicle_types, LOAD_TIME
    )
    for table_name, input_df, violations_df, join_keys in (
        (
            "checked_uploads",
            tables.upload_requests,
            upload_violations_df,
            ["request_id"],
        ),
        (
            "checked_facts",
            tables.facts,
            fact_violations_df,
            ["event_id", "camera_id", "captured_at"],
        ),
    ):
        for partition, join_type in (
            (validation.CLEAN, "left_anti"),
            (validation.QUARANTINE, "left_semi"),
        ):
            assert_rows_equal(
                validation.validated_table(warehouse, table_name)
                .read([partition])
                .select(*input_df.columns),
                input_df.join(violations_df, join_keys, join_type)
                .select(*input_df.columns)
                .collect(),
            )
    counts_per_rule = fact_violations_df.groupBy("rule_name").count().collect()
    assert_rows_equal(
        warehouse.table("failing_frames_per_rule").read(), counts_per_rule
    )


def test_late_frame_extends_alert_without_duplicating_it(spark, warehouse):
    frames = [frame(f"e{hour}", "c", at(hour), 50) for hour in (8, 9, 7)]
    for frame_count in (2, 2, 3):
        star = make_small_star_schema(spark)._replace(
            facts=make_facts_df(spark, *frames[:frame_count])
        )
        alerts_table = alerts.refresh_alerts(warehouse, star, "high_congestion_alerts")
    assert_rows_equal(alerts_table.read(), [("c", at(7), "e7", at(9), 3, 50, 50.0)])
