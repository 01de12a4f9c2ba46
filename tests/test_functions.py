"""Tests for column expressions against manually verified values."""

from datetime import datetime
from uuid import UUID

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions import names, numbers, times, traffic
from roadflow.sources.inputs import create_local_dataframe

VALUE_COLUMN = "value"
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate_expression(spark, expression, data_type, values):
    df = create_local_dataframe(
        spark, [(value,) for value in values], schemas.record(value=data_type)
    )
    return [row[0] for row in df.select(expression).collect()]


def check(spark, expression, data_type, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, data_type, cases)))
        == cases
    )


def test_parses_iso_timestamps_without_timezone_conversion(spark):
    cases = {
        "2026-01-05": datetime(2026, 1, 5),
        "2026-01-05 08:30": datetime(2026, 1, 5, 8, 30),
        "2026-01-05T08:30:59.999999+07:00": datetime(2026, 1, 5, 8, 30, 59),
        "2025-03-30T02:30:00Z": datetime(2025, 3, 30, 2, 30),
        **dict.fromkeys(
            ["", "2026", "2026-02-30", "2026-01-05T24:00", "2026-01-05\n", None]
        ),
    }
    check(spark, times.parse_iso_time(VALUE_COLUMN), schemas.TEXT, cases)


def test_malformed_capture_time_defaults_to_load_time_and_hour_to_noon(spark):
    fallback = datetime(2026, 1, 6)
    check(
        spark,
        times.parse_capture_time(VALUE_COLUMN, fallback),
        schemas.TEXT,
        {"soon": fallback},
    )
    check(
        spark,
        times.capture_hour(VALUE_COLUMN),
        schemas.TEXT,
        {"soon": 12, "2026-01-05T08:30+07:00": 8},
    )


@few_examples
@given(st.lists(st.datetimes(datetime(1600, 1, 1), datetime(9000, 1, 1)), min_size=20))
def test_timestamp_functions_match_python_in_any_timezone(spark, timestamps):
    timestamps = [*timestamps, datetime(2025, 3, 30, 2, 30, 0, 120000)]
    formatted = times.format_iso_timestamp(VALUE_COLUMN)
    expression = F.struct(
        formatted, times.parse_iso_time(formatted), times.hour_start(VALUE_COLUMN)
    )
    assert [
        tuple(row)
        for row in evaluate_expression(spark, expression, schemas.TIME, timestamps)
    ] == [
        (
            t.isoformat(),
            t.replace(microsecond=0),
            t.replace(minute=0, second=0, microsecond=0),
        )
        for t in timestamps
    ]


@few_examples
@given(st.lists(st.integers(-(2**62), 2**63 - 1), min_size=20))
def test_floor_division_is_exact(spark, values):
    quotients = evaluate_expression(
        spark, numbers.floor_div(F.col(VALUE_COLUMN), 100), schemas.LONG, values
    )
    assert quotients == [value // 100 for value in values]


def test_rounds_half_to_even(spark):
    cases = {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, -0.125: -0.12}
    check(spark, numbers.round_half_even(F.col(VALUE_COLUMN), 2), schemas.DOUBLE, cases)


def test_percentages_have_no_trailing_zeros(spark):
    cases = {
        1: "100%",
        3: "33.33%",
        8: "12.5%",
        10: "10%",
        10_000: "0.01%",
        100_000: "0%",
    }
    check(
        spark,
        numbers.format_percent(F.lit(1), F.col(VALUE_COLUMN)),
        schemas.LONG,
        cases,
    )


def test_congestion_level_thresholds_are_inclusive(spark):
    cases = {-1: "Low", 14: "Low", 15: "Medium", 44: "Medium", 45: "High", None: None}
    check(spark, traffic.congestion_level(F.col(VALUE_COLUMN)), schemas.LONG, cases)


def test_maps_hours_to_day_parts(spark):
    parts = evaluate_expression(
        spark, traffic.day_part(F.col(VALUE_COLUMN)), schemas.INT, range(24)
    )
    assert [hour for hour, part in enumerate(parts) if part == "peak"] == [
        7,
        8,
        9,
        17,
        18,
        19,
    ]
    assert [hour for hour, part in enumerate(parts) if part == "night"] == [
        *range(6),
        22,
        23,
    ]


def test_calibration_truncates_and_clamps_at_zero(spark):
    check(
        spark,
        traffic.calibrate_count(F.col(VALUE_COLUMN), F.lit(130), F.lit(0)),
        schemas.INT,
        {15: 19},
    )
    check(
        spark,
        traffic.calibrate_count(F.col(VALUE_COLUMN), F.lit(100), F.lit(-1)),
        schemas.INT,
        {0: 0, 3: 2},
    )


def test_splits_object_uri_into_bucket_and_key(spark):
    cases = {
        "s3://b/u/x.jpg": ["b", "u/x.jpg"],
        "s3:///": ["", ""],
        **dict.fromkeys(["s3://b", "S3://b/x", "http://b/x", "", None], [None, None]),
    }
    check(
        spark,
        F.array(*names.parse_object_uri(F.col(VALUE_COLUMN)).values()),
        schemas.TEXT,
        cases,
    )


def test_builds_filename_and_object_key(spark):
    timestamp = datetime(2025, 3, 30, 2, 5, 9, 900000)
    filename = names.frame_filename(F.lit("c-1"), VALUE_COLUMN)
    key = names.object_key(VALUE_COLUMN, F.lit("id"), filename)
    check(
        spark,
        key,
        schemas.TIME,
        {timestamp: "uploads/2025/03/30/id_c-1_20250330_020509.jpg"},
    )


def test_deterministic_uuids_are_valid_distinct_and_repeatable(spark):
    ids = evaluate_expression(
        spark,
        names.deterministic_uuid(F.col(VALUE_COLUMN)),
        schemas.TEXT,
        ["1", "2", "1"],
    )
    assert ids[0] == ids[2] != ids[1]
    assert all(
        str(UUID(uuid_str)) == uuid_str and UUID(uuid_str).version == 8
        for uuid_str in ids
    )
