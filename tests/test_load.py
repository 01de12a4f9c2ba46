"""Tests for the queue load, including image, detector and job failures."""

import json
import sys
from collections import Counter
from unittest import mock

import pytest
from pyspark import TaskContext

from roadflow import schemas
from roadflow.detectors.neural import NeuralModel
from roadflow.detectors.stand_in import stand_in_detector
from roadflow.domain import ROAD_USERS
from roadflow.jobs.dead_letters import quarantine_messages, replay_dead_letters
from roadflow.jobs.load import QueueLoad, load_image_dimension
from roadflow.jobs.setup import import_facts
from roadflow.jobs.training import write_fallback_model
from roadflow.models.seasonal import make_model_imputer
from roadflow.operators.counting import make_counter_with_fallback, impute_counts
from roadflow.operators.detection import detect_objects
from roadflow.operators.dimensions import get_current_images
from roadflow.operators.events import get_valid_events
from roadflow.plans import loading, loading_sql
from roadflow.sources.buckets import Buckets
from roadflow.sources.inputs import create_local_dataframe, stream_parquet
from roadflow.sources.lake import Lake
from roadflow.sources.queue import Queue
from roadflow.sources.table import Batch
from roadflow.streaming.run import StreamRun
from tests.awkward_tables import write_rows
from tests.colour_network import build_colour_model
from tests.samples import (
    LOAD_TIME,
    at,
    make_facts_df,
    frame,
    make_lake_df,
    message,
    make_image,
)
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    failing_write,
    list_parquet_files,
)

MESSAGES = [
    message(1, "busy", capture_timestamp=at(-13).isoformat()),
    message(2, "busy", filename="again.jpg"),
    message(3, "torn"),
    message(4, "gone", capture_timestamp="noon"),
    # Intentionally malformed JSON body.
    (5, at(9), b'{"event_id": '),
]
RANGES = {
    "peak": [(15, 30), (40, 80), (2, 6), (1, 3), (5, 15)],
    "night": [(0, 3), (1, 5), (0, 0), (1, 4), (0, 1)],
    "normal": [(5, 15), (15, 35), (0, 2), (0, 2), (2, 6)],
}


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.table.append(
        make_lake_df(
            spark, busy=make_image(*[2] * 14, 0, 1), torn=b"\xff\xd8", lost=None
        )
    )
    return lake


@pytest.fixture
def queue(spark, tmp_path):
    write_rows(tmp_path / "queue" / "0.parquet", schemas.QUEUE_MESSAGES, MESSAGES)
    return stream_parquet(spark, str(tmp_path / "queue"), schemas.QUEUE_MESSAGES)


def make_queue_load(warehouse, lake, counter=None, **options):
    counter = counter or make_counter_with_fallback(stand_in_detector)
    return QueueLoad(warehouse, lake, counter, load_time=LOAD_TIME, **options)


def read_car_facts(warehouse, *columns):
    return warehouse.facts.read().filter("vehicle_type_id = 1").select(*columns)


@pytest.mark.parametrize(
    "crash_at", ["dead_letters", "dim_images", "fact_traffic_flow"]
)
def test_load_recovers_from_crash_at_any_write_and_is_idempotent(
    warehouse, lake, queue, run, crash_at
):
    with failing_write(crash_at):
        make_queue_load(warehouse, lake).run(queue, run)
    assert warehouse.facts.read().isEmpty()

    make_queue_load(warehouse, lake).run(queue, run)
    written_files = list_parquet_files(warehouse.location)
    make_queue_load(warehouse, lake).run(queue, run)

    assert list_parquet_files(warehouse.location) == written_files
    assert warehouse.facts.read().count() == 20
    assert_rows_equal(
        read_car_facts(
            warehouse,
            "captured_at",
            "vehicle_count",
            "congestion_level",
            "count_source",
        ),
        [
            (at(-13), 14, "Medium", "measured"),
            (at(9), 14, "Medium", "measured"),
            (at(9), 0, "Low", "failed"),
            (LOAD_TIME, 0, "Low", "failed"),
        ],
    )
    assert_rows_equal(
        read_car_facts(warehouse, "failure").dropna(), [("undecodable",), ("missing",)]
    )
    images_df = warehouse.images.read()
    dead_letters_df = warehouse.dead_letters.read()
    assert_rows_equal(
        images_df.select("filename"), [("busy.jpg",), ("torn.jpg",), ("gone.jpg",)]
    )
    assert_rows_equal(
        dead_letters_df.select("reason", "body"), [("not_object", MESSAGES[4][2])]
    )


def test_empty_batch_writes_nothing(spark, warehouse, lake):
    empty_df = create_local_dataframe(spark, [], schemas.QUEUE_MESSAGES)
    make_queue_load(warehouse, lake).load_batch(empty_df, Batch("empty"))
    load_image_dimension(warehouse, empty_df)
    assert not list(warehouse.tables())


def test_redelivered_events_are_deduplicated_even_with_new_checkpoint(
    spark, tmp_path, warehouse, lake, queue, run
):
    import_facts(warehouse, make_facts_df(spark, frame("torn", "north", at(-5000), 7)))
    existing_files = set(warehouse.facts.read().inputFiles())
    loader = make_queue_load(warehouse, lake, once_per_event=True)
    with failing_write("fact_traffic_flow"):
        loader.run(queue, run)
    loader.run(queue, run)
    loader.run(queue, StreamRun(str(tmp_path / "other-progress")))

    loaded_df = read_car_facts(warehouse, "event_id", "vehicle_count")
    assert_rows_equal(loaded_df, [("torn", 7), ("busy", 14), ("gone", 0)])
    assert existing_files < set(loaded_df.inputFiles())


def test_image_upsert_keeps_latest_batch_and_is_idempotent(spark, warehouse):
    def load_images(*rows):
        load_image_dimension(
            warehouse, create_local_dataframe(spark, rows, schemas.QUEUE_MESSAGES)
        )
        return get_current_images(warehouse.images.read(), "filename").collect()

    assert load_images(*MESSAGES[:2]) == [("i-busy", "busy.jpg")]
    assert (
        load_images(MESSAGES[1])
        == load_images(MESSAGES[1])
        == [("i-busy", "again.jpg")]
    )


def test_custom_detector_loads_once_per_task_and_isolates_failures_per_image(spark):
    load_count = spark.sparkContext.accumulator(0)

    def make_detector():
        load_count.add(1)
        return lambda content: {b"a": [2, 9], b"b": None, b"c": ["car"]}[content]

    objects_df = make_lake_df(
        spark, a=b"a", b=b"b", c=b"c", d=b"raises", e=None
    ).coalesce(1)
    detections_df = detect_objects(objects_df, make_detector)
    assert_rows_equal(
        detections_df.selectExpr("class_ids", "failure", "inference_time_ms >= 0"),
        [
            ([2, 9], None, True),
            (None, "undecodable", True),
            *[(None, "detector_error", True)] * 2,
            (None, "unreadable", True),
        ],
    )
    assert load_count.value == 1


def test_missing_model_fails_load_unless_imputation_is_enabled(
    spark, warehouse, lake, queue, run
):
    missing_detector = NeuralModel("not-installed.onnx").detector
    with pytest.raises(Exception, match="there is no model"):
        make_queue_load(
            warehouse, lake, make_counter_with_fallback(missing_detector)
        ).run(queue, run)

    history_df = make_facts_df(
        spark, *[frame(f"e{hour}", "north", at(hour), 6) for hour in range(48)]
    )
    imputer = make_model_imputer(write_fallback_model(warehouse, history_df))
    make_queue_load(
        warehouse, lake, make_counter_with_fallback(missing_detector, imputer)
    ).run(queue, run)
    loaded_df = read_car_facts(warehouse, "count_source", "vehicle_count")
    assert_rows_equal(loaded_df, [*[("imputed", 6)] * 3, ("failed", 0)])


def test_missing_codec_on_executors_is_treated_as_model_load_failure(
    spark, tmp_path, warehouse, lake, queue, run
):
    (tmp_path / "model.onnx").write_bytes(build_colour_model(cells=2))
    model = NeuralModel(str(tmp_path / "model.onnx"))

    def make_detector():
        if TaskContext.get() is None:
            return stand_in_detector()
        with mock.patch.dict(sys.modules, {"PIL.Image": None}):
            return model.detector()

    with pytest.raises(Exception, match="PIL"):
        make_queue_load(warehouse, lake, make_counter_with_fallback(make_detector)).run(
            queue, run
        )
    assert warehouse.facts.read().isEmpty()
    make_queue_load(
        warehouse, lake, make_counter_with_fallback(make_detector, impute_counts)
    ).run(queue, run)
    loaded_df = read_car_facts(warehouse, "count_source", "failure")
    assert_rows_equal(loaded_df, [*[("imputed", None)] * 3, ("failed", "missing")])


@pytest.mark.parametrize(
    ("make_detector", "source"), [(stand_in_detector, "measured"), (None, "imputed")]
)
def test_path_traversal_and_invalid_keys_fail_without_affecting_valid_keys(
    spark, tmp_path, warehouse, make_detector, source
):
    for name in ("b/a 1%/ü.jpg", "private"):
        (tmp_path / "buckets" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "buckets" / name).write_bytes(make_image(2))
    keys = [
        "a 1%/ü.jpg",
        "../private",
        "a 1%//ü.jpg",
        "a 1%",
        "a 1%/ü.jpg/x",
        "x" * 999,
        "",
        "\0",
    ]
    messages_df = create_local_dataframe(
        spark, map(message, range(len(keys)), keys), schemas.QUEUE_MESSAGES
    )
    counter = make_counter_with_fallback(make_detector, impute_counts)
    bucket_store = Buckets(spark, f"{tmp_path}/buckets")
    make_queue_load(warehouse, bucket_store, counter).load_batch(
        messages_df, Batch("x")
    )
    assert_rows_equal(
        read_car_facts(warehouse, "event_id", "count_source"),
        zip(keys, [source] + ["failed"] * 7),
    )


@pytest.mark.parametrize(("hour", "part"), [(8, "peak"), (3, "night"), (12, "normal")])
def test_imputed_counts_are_uniformly_distributed_over_range(spark, hour, part):
    events_df = spark.range(8000).selectExpr(
        "string(id) AS event_id", f"{hour} AS capture_hour"
    )
    rows = impute_counts(events_df).collect()
    for road_user, (low, high) in zip(ROAD_USERS, RANGES[part]):
        frequencies = Counter(row[road_user.column] for row in rows)
        assert sorted(frequencies) == list(range(low, high + 1))
        assert min(frequencies.values()) > 0.7 * len(rows) / len(frequencies)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_counts_without_model_fall_within_calibrated_ranges(spark, folders, tables):
    sql = connect_duckdb(folders[tables]).sql
    rules = {row[:2]: row[2:] for row in sql("FROM calibration_rules").fetchall()}
    expected = sql(
        f"""SELECT delivery_seq, event_id, camera_id, capture_hour, content IS NOT NULL
            FROM ({loading_sql.DECODE_EVENTS}) LEFT JOIN lake_objects USING (bucket, s3_key)"""
    ).fetchall()
    rows = loading.process_queue_without_model(spark, folders[tables]).collect()
    for row, (*key, hour, has_content) in zip(
        sorted(rows), sorted(expected), strict=True
    ):
        day_part = (
            "peak"
            if hour in (7, 8, 9, 17, 18, 19)
            else "normal" if 5 < hour < 22 else "night"
        )
        assert list(row[:5]) == [*key, day_part, "imputed" if has_content else "failed"]
        for road_user, (low, high) in zip(ROAD_USERS, RANGES[day_part]):
            factor, delta = rules.get((row.camera_id, road_user.name), (100, 0))
            valid_counts = {
                max(0, n * factor // 100 + delta) for n in range(low, high + 1)
            }
            assert row[road_user.column] in (valid_counts if has_content else {0})
        total = sum(row[5:10])
        assert (
            row.congestion_level
            == ["Low", "Medium", "High"][(total >= 15) + (total >= 45)]
        )


def test_replay_publishes_repaired_dead_letters_once_and_keeps_the_rest(
    spark, tmp_path, warehouse, lake
):
    invalid_messages = [
        message(
            1, "busy", bucket=None, file_size_bytes="big", capture_timestamp="as sent"
        ),
        message(2, "busy", event_id=None),
        message(3, "lost", file_size_bytes=None),
        MESSAGES[4],
    ]
    dead_letter_table = warehouse.dead_letters
    queue = Queue(spark, str(tmp_path / "queue"))
    quarantine_messages(
        create_local_dataframe(spark, invalid_messages, schemas.QUEUE_MESSAGES),
        dead_letter_table,
    )
    with failing_write("dead_letters"):
        replay_dead_letters(dead_letter_table, lake.read(), queue)
    for _ in range(2):
        replay_dead_letters(dead_letter_table, lake.read(), queue)

    [published] = [json.loads(row.body) for row in queue.read().collect()]
    assert (published["bucket"], published["file_size_bytes"]) == ("b", 20)
    assert (published["camera_id"], published["capture_timestamp"]) == (
        "north",
        "as sent",
    )
    assert get_valid_events(queue.read()).count() == 1
    assert_rows_equal(
        dead_letter_table.read().select("delivery_seq"), [(2,), (3,), (5,)]
    )
