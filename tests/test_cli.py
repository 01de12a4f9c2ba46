"""Integration tests that run CLI commands in the order a deployment would use them."""

from collections import Counter

import pytest

from roadflow import cli, schemas
from roadflow.jobs.setup import import_star_schema
from roadflow.operators.dimensions import get_current_cameras
from roadflow.plans import alerts_sql, quality_sql
from roadflow.plans import maintenance_sql as sql
from roadflow.plans.common_sql import FRAMES
from roadflow.sources.lake import Lake
from roadflow.sources.warehouse import Warehouse
from tests.awkward_tables import VEHICLE_TYPE_NAMES, write_rows
from tests.samples import (
    make_lake_df,
    message,
    make_image,
    result,
    make_small_star_schema,
)
from tests.support import assert_rows_equal, connect_duckdb, get_data_folder


@pytest.fixture
def roadflow(spark, tmp_path, capsys):
    """Return a CLI runner that expands `@x` to an exported table's path and `~x` to a temp path."""

    def expand_path(token: str) -> str:
        if token.startswith("@"):
            return get_data_folder("sf0.001") + (
                f"/{token[1:]}.parquet" if token[1:] else ""
            )
        return str(tmp_path / token[1:]) if token.startswith("~") else token

    def run_command(command: str) -> str:
        args = cli.build_parser().parse_args(
            [expand_path(token) for token in command.split()]
        )
        args.command(spark, args)
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_empty_warehouse_to_report(spark, tmp_path, roadflow):
    roadflow("create-warehouse --warehouse ~w --cameras @dim_cameras")
    assert roadflow("report --warehouse ~w").count("(empty)") == 4

    path_args = "--lake ~lake --queue ~queue"
    roadflow(
        f"ingest --requests @upload_requests {path_args} --receipts ~receipts --checkpoint ~c1"
    )
    roadflow(
        f"process-queue {path_args} --warehouse ~w --checkpoint ~c2 --model missing.onnx"
        " --impute-by-rules @calibration_rules --once-per-event"
    )
    roadflow("rescore --warehouse ~w --lake ~lake --model stand-in")
    roadflow(f"replay-dead-letters --warehouse ~w {path_args}")
    roadflow(
        "live --job first-deliveries --sources ~queue --warehouse ~w --checkpoint ~c3"
    )

    warehouse = Warehouse(spark, str(tmp_path / "w"))
    facts = warehouse.facts.read()
    assert facts.count() == 5 * warehouse.table("first_deliveries").read().count() > 0
    report = roadflow("report --warehouse ~w")
    assert "(empty)" not in report and "percentage" in report and "latitude" in report
    image_id = facts.filter("count_source = 'measured'").first().image_id
    assert "Pedestrian" in roadflow(
        f"show-image --warehouse ~w --lake ~lake --image-id {image_id}"
    )


def test_maintenance_commands_on_imported_warehouse(spark, tmp_path, roadflow):
    now_arg = "--now 2025-04-10"
    folder = get_data_folder("sf0.001")
    connection = connect_duckdb(folder)

    def run_and_read(command: str, table: str):
        roadflow(f"{command} --warehouse ~w")
        return Warehouse(spark, str(tmp_path / "w")).table(table).read()

    def fetch_rows(statement: str, columns: str = "*") -> list[tuple]:
        return connection.sql(f"SELECT {columns} FROM ({statement})").fetchall()

    facts = run_and_read("import-tables --tables @", "fact_traffic_flow").select(
        *schemas.FACTS.names
    )
    assert_rows_equal(
        facts, fetch_rows("FROM fact_traffic_flow", ", ".join(facts.columns))
    )
    validated_df = run_and_read(
        "validate-uploads --requests @upload_requests", "checked_uploads"
    )
    violations_df = validated_df.selectExpr(
        "request_id", "explode(broken_rules)", "camera_id"
    )
    assert_rows_equal(violations_df, fetch_rows(quality_sql.VALIDATE_UPLOADS))
    failures_per_rule = Counter(
        name for (name,) in fetch_rows(quality_sql.VALIDATE_FACTS, "rule_name")
    )
    assert_rows_equal(
        run_and_read(f"validate-facts {now_arg}", "failing_frames_per_rule"),
        failures_per_rule.items(),
    )
    assert_rows_equal(
        run_and_read("refresh-alerts", "stuck_zero_alerts"),
        fetch_rows(alerts_sql.STUCK_ZERO_ALERTS),
    )
    assert_rows_equal(
        run_and_read("build-rollups", "hourly_camera_rollup"),
        fetch_rows(sql.HOURLY_CAMERA_ROLLUP),
    )
    rollup = run_and_read(
        "update-rollup --results @detector_results --batch monday",
        "hourly_camera_rollup",
    )
    updated_rows = fetch_rows(
        sql.UPDATE_HOURLY_ROLLUP, "* EXCLUDE (frames_before, vehicles_before)"
    )
    assert updated_rows and set(updated_rows) < {row[:4] for row in rollup.collect()}
    clusters = run_and_read(f"train {now_arg}", "models/camera_clusters").select(
        "camera_id", "frames"
    )
    assert (
        set()
        < set(clusters.collect())
        <= set(fetch_rows(f"SELECT camera_id, count(*) FROM {FRAMES} GROUP BY 1"))
    )
    causes = run_and_read(
        "record-failures --tables @ --model stand-in", "failure_causes"
    )
    assert_rows_equal(causes, fetch_rows(quality_sql.RECORD_FAILURE_CAUSES))
    rules = run_and_read(
        "fit-calibration --lake @lake_objects --model stand-in", "calibration_rules"
    )
    assert {row.vehicle_type_name for row in rules.collect()} == set(
        VEHICLE_TYPE_NAMES[1:]
    )
    cameras = run_and_read(
        "upsert-cameras --updates @camera_updates --batch monday", "dim_cameras"
    )
    assert_rows_equal(
        get_current_cameras(cameras, "location"),
        fetch_rows(sql.UPSERT_CAMERAS, "camera_id, location"),
    )
    compacted_df = run_and_read("compact-files --max-writes 1", "dim_cameras")
    assert_rows_equal(compacted_df, cameras.collect())
    assert len({file.rpartition("/")[0] for file in compacted_df.inputFiles()}) == 1
    images = run_and_read("compact-images", "dim_images")
    assert_rows_equal(
        images, fetch_rows(sql.COMPACT_IMAGE_DIMENSION, ", ".join(images.columns))
    )
    facts = run_and_read("dedupe-facts", "fact_traffic_flow").select(
        *schemas.FACTS.names
    )
    assert_rows_equal(facts, fetch_rows(sql.DEDUPE_FACTS, ", ".join(facts.columns)))

    assert "202503" in roadflow(
        f"expire-facts --warehouse ~w --retention-days 12 {now_arg}"
    )
    assert "image_catalog" in roadflow("refresh-dashboard --warehouse ~w")
    assert "peak_ratio" in roadflow("query --name daily_peak_hour --tables ~w")
    superseded = roadflow("superseded --warehouse ~w")
    assert (
        "capture_month=202503" in superseded
        and "dim_images" in superseded
        and "dashboard" not in superseded
    )


def test_run_all_executes_full_pipeline(roadflow):
    command = "run-all --requests @upload_requests --cameras @dim_cameras --root ~all --model stand-in"
    assert "Motorcycle" in roadflow(command)


def test_query_does_not_overwrite_existing_output(spark, tmp_path, roadflow):
    command = "query --name latest_images --tables @ --output ~out"
    roadflow(command)
    with pytest.raises(Exception, match="already exists"):
        roadflow(command)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_query_prints_all_rows_and_accepts_camera_id_and_timestamp(
    spark, warehouse, roadflow, monkeypatch
):
    monkeypatch.setattr(cli, "PAGE_ROWS", 7)
    import_star_schema(warehouse, make_small_star_schema(spark))
    query = "query --tables ~warehouse --name"
    assert roadflow(f"{query} star_join").count(" road") == 25
    assert roadflow(f"{query} star_join --rows 3").count(" road") == 3
    assert roadflow("query --tables @ --name star_join").count("Pedestrian") > 100
    assert roadflow(f"{query} camera_dashboard --camera-id south") != roadflow(
        f"{query} camera_dashboard"
    )
    assert "| e1 " in roadflow(f"{query} camera_status_board --now 2026-01-05T09:00")
    with pytest.raises(SystemExit, match="takes no camera_id"):
        roadflow(f"{query} star_join --camera-id south")


def test_discovers_files_added_between_runs(spark, tmp_path, warehouse, roadflow):
    warehouse.facts.create()
    (tmp_path / "buckets" / "b").mkdir(parents=True)
    for number, key in enumerate(["first", "second 2%"], 1):
        (tmp_path / "buckets" / "b" / key).write_bytes(make_image(*[2] * number))
        write_rows(
            tmp_path / "queue" / key / "0.parquet",
            schemas.QUEUE_MESSAGES,
            [message(number, key)],
        )
        path_args = "--queue ~queue --buckets ~buckets --warehouse ~warehouse"
        roadflow(f"process-queue {path_args} --model stand-in --checkpoint ~progress")
        assert "1 new" in roadflow(
            "import-images --files ~buckets/b --bucket b --lake ~lake"
        )

    car_counts_df = (
        warehouse.facts.read()
        .filter("vehicle_type_id = 1")
        .select("event_id", "vehicle_count")
    )
    assert_rows_equal(car_counts_df, [("first", 1), ("second 2%", 2)])
    imported_df = Lake(spark, str(tmp_path / "lake")).read().select("s3_key", "content")
    assert_rows_equal(
        imported_df, [("first", make_image(2)), ("second 2%", make_image(2, 2))]
    )


def test_exports_and_expires_images(spark, tmp_path, warehouse, roadflow):
    import_star_schema(warehouse, make_small_star_schema(spark))
    lake = Lake(spark, str(tmp_path / "lake"))
    path_args = "--warehouse ~warehouse --lake ~lake"
    lake.table.append(make_lake_df(spark, e1=make_image(2), e4=make_image(3)))
    roadflow(f"show-image {path_args} --image-id i-e1 --pictures ~out")
    assert [path.read_bytes() for path in tmp_path.rglob("*.jpg")] == [make_image(2)]
    assert "unavailable | 1" in roadflow(
        f"export-pictures {path_args} --camera-id south --pictures ~out"
    )

    write_rows(
        tmp_path / "queue" / "a" / "0.parquet",
        schemas.QUEUE_MESSAGES,
        [message(1, "e4")],
    )
    roadflow(
        f"expire-images {path_args} --queue ~queue --retention-days 1 --now 2026-02-01"
    )
    assert_rows_equal(lake.read().select("s3_key"), [("e4",)])
    assert "day=undated" in roadflow(f"superseded {path_args}")


@pytest.mark.parametrize(
    ("job", "schema", "row"),
    [
        ("first-deliveries", schemas.QUEUE_MESSAGES, lambda seq: message(seq, "e")),
        ("stuck-zeros", schemas.DETECTOR_RESULTS, lambda seq: result(seq, 0)),
    ],
)
def test_order_dependent_streaming_job_rejects_out_of_order_files(
    tmp_path, roadflow, job, schema, row
):
    command = (
        f"live --job {job} --sources ~source --warehouse ~w --checkpoint ~progress"
    )
    write_rows(tmp_path / "source" / "0.parquet", schema, [row(9)])
    roadflow(command)
    write_rows(tmp_path / "source" / "1.parquet", schema, [row(1)])
    with pytest.raises(Exception, match="_seq 1 of .* arrived after 9"):
        roadflow(command)


def test_streaming_job_requires_append_only_source(spark, warehouse, roadflow):
    import_star_schema(warehouse, make_small_star_schema(spark))
    path_args = "--sources ~warehouse/fact_traffic_flow --warehouse ~warehouse --checkpoint ~progress"
    with pytest.raises(ValueError, match="append-only"):
        roadflow(f"live --job hourly-counts {path_args}")
