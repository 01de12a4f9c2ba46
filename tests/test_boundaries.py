"""Boundary tests with hand-computed results, using rows at and just beyond each threshold."""

import hashlib
import math
from datetime import timedelta

import pytest

from roadflow import schemas
from roadflow.operators import (
    alerts,
    detection,
    lake,
    quality,
    rollups,
    runs,
    spatial,
    trends,
)
from roadflow.operators.events import decode_event, get_valid_events
from roadflow.operators.frames import frame_counts_wide
from roadflow.operators.uploads import resent_uploads
from roadflow.sources.inputs import create_local_dataframe, stream_parquet
from roadflow.streaming import alerts as live_alerts
from roadflow.streaming import views
from tests.awkward_tables import write_rows
from tests.samples import (
    BASE_DATE,
    at,
    make_cameras_df,
    make_facts_df,
    frame,
    make_lake_df,
    message,
    request,
    result,
    make_small_star_schema,
)
from tests.support import assert_rows_equal

MONDAY, TUESDAY = BASE_DATE.date(), at(24).date()
# Longitude offsets that are exactly representable as floats: 499.4 m and 501.1 m at the equator.
NEAR, FAR = 1177 / 2**18, 1181 / 2**18
METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def make_frame_series(*points: tuple, camera: str = "c") -> list[list[tuple]]:
    """Build frames e0, e1, ... for one camera from (timestamp, vehicle total) pairs."""
    return [
        frame(f"e{n}", camera, time, total) for n, (time, total) in enumerate(points)
    ]


def make_images_df(spark, *upload_times):
    """Build the image dimension for frames e0, e1, ... with the given upload times."""
    rows = [
        (n, f"i-e{n}", "", f"s3://b/e{n}", 1, "", time)
        for n, time in enumerate(upload_times)
    ]
    return create_local_dataframe(spark, rows, schemas.IMAGES)


@pytest.fixture
def stream(spark, tmp_path):
    def make_stream(schema, *rows):
        write_rows(tmp_path / schema.names[1] / "0.parquet", schema, list(rows))
        return stream_parquet(spark, str(tmp_path / schema.names[1]), schema)

    return make_stream


def test_congestion_run_ends_when_gap_exceeds_5400_seconds(spark):
    facts = make_facts_df(
        spark,
        *make_frame_series(
            (at(23), 45), (at(23, 5400), 47), (at(23, 10801), 50), (at(27), 44)
        ),
    )
    assert_rows_equal(
        alerts.high_congestion_alerts(facts),
        [("c", at(23), "e0", at(23, 5400), 2, 47, 46.0)],
    )
    transitions = [row[:4] for row in runs.congestion_transitions(facts).collect()]
    assert_rows_equal(
        transitions, [("c", "High", "High", 1), ("c", "High", "Medium", 1)]
    )


def test_silent_camera_alert_requires_gap_over_10800_seconds(spark):
    facts = make_facts_df(
        spark, *make_frame_series(*[(BASE_DATE, 1)] * 3), frame("e3", "d", BASE_DATE, 1)
    )
    images = make_images_df(spark, at(), at(0, 10800), at(0, 21601), at(0, 10800))
    cameras = make_cameras_df(spark, dict.fromkeys(["c", "d", "mute"], (1.0, 1.0)))
    assert_rows_equal(
        alerts.silent_camera_alerts(facts, images, cameras),
        [
            ("c", "ended", at(3), at(6, 1), 10801),
            ("d", "ongoing", at(3), None, 10801),
            ("mute", "never", None, None, None),
        ],
    )


def test_anomaly_requires_absolute_score_over_five_and_at_least_five_frames(spark):
    totals = {8: [20, 20, 20, 25, 14], 9: [20, 20, 20, 90], 10: [18, 20, 22, 24, 33]}
    facts = make_facts_df(
        spark,
        *make_frame_series(*[(at(hour), n) for hour in totals for n in totals[hour]]),
    )
    assert_rows_equal(
        alerts.traffic_anomalies(facts),
        [
            ("e4", "c", at(8), 14, 20.0, 0.0, -6.0),
            ("e13", "c", at(10), 33, 22.0, 2.0, 5.5),
        ],
    )


def test_upload_lag_is_late_over_3600_seconds_and_early_when_negative(spark):
    facts = make_facts_df(spark, *make_frame_series(*[(BASE_DATE, 1)] * 4))
    images = make_images_df(spark, at(0, -1), at(), at(0, 3600), at(0, 3601))
    assert_rows_equal(alerts.upload_lag(facts, images), [("c", 4, 1, 1, 0, 3601, 3601)])
    assert_rows_equal(
        alerts.late_frames(facts, images).select("image_id", "lag_seconds"),
        [("i-e3", 3601)],
    )


def test_day_parts_and_weekdays_change_on_hour_boundaries(spark):
    points = [
        (at(6, -1), 2),
        (at(6), 10),
        (at(7), 45),
        (at(10, -1), 44),
        (at(22), 4),
        (at(0, -1), 9),
    ]
    facts = make_facts_df(
        spark, *make_frame_series(*points, (at(6 + 168), 11), (at(6 + 168), 30))
    )
    assert_rows_equal(
        trends.day_part_profile(facts),
        [
            ("c", "night", 3, 5.0, 0.0),
            ("c", "normal", 3, 17.0, 0.0),
            ("c", "peak", 2, 44.5, 0.5),
        ],
    )
    assert_rows_equal(
        trends.weekly_traffic_profile(facts).filter("hour_of_day IN (6, 23)"),
        [("c", 1, 6, 3, 2, 17.0, 11.0), ("c", 7, 23, 1, 1, 9.0, 9.0)],
    )


def test_peak_hour_tie_picks_earliest_and_weekly_change_looks_back_seven_days(spark):
    facts = make_facts_df(
        spark,
        *make_frame_series(
            (at(8), 10),
            (at(8.5), 30),
            (at(17), 20),
            (at(23), 4),
            (at(168), 0),
            (at(192), 5),
        ),
    )
    assert_rows_equal(
        trends.daily_peak_hour(facts).filter("peak_avg != 5"),
        [
            ("c", MONDAY, 8, 2, 20.0, 16.0, 1.25),
            ("c", at(168).date(), 0, 1, 0.0, 0.0, None),
        ],
    )
    assert_rows_equal(
        trends.week_over_week_change(facts).select(
            "avg_total", "previous_avg", "week_ratio"
        ),
        [(16.0, None, None), (0.0, 16.0, 0.0), (5.0, None, None)],
    )


def test_camera_ranking_requires_three_frames_and_breaks_ties_by_high_frame_count(
    spark,
):
    totals = {
        "a": [45, 44, 0],
        "b": [45, 50, 0, 0, 0, 0],
        "few": [90, 90],
        "stray": [90] * 3,
    }
    frames = [
        rows
        for camera_id in totals
        for rows in make_frame_series(
            *[(at(8), n) for n in totals[camera_id]], camera=camera_id
        )
    ]
    cameras = make_cameras_df(spark, dict.fromkeys(["a", "b", "few"], (1.0, 1.0)))
    assert_rows_equal(
        trends.most_congested_cameras(make_facts_df(spark, *frames), cameras),
        [
            (MONDAY, 1, "b", "b road", 6, 2, 1 / 3),
            (MONDAY, 2, "a", "a road", 3, 1, 1 / 3),
        ],
    )


def test_rolling_average_and_congestion_duration_span_midnight(spark):
    facts = make_facts_df(
        spark, *make_frame_series((at(23.5), 45), (at(24.5), 15), (at(25.5, 1), 14))
    )
    assert_rows_equal(
        trends.rolling_traffic_average(facts),
        [
            ("c", at(23.5), 1, 45.0),
            ("c", at(24.5), 2, 30.0),
            ("c", at(25.5, 1), 1, 14.0),
        ],
    )
    durations = [
        (MONDAY, "High", 1800),
        (TUESDAY, "High", 1800),
        (TUESDAY, "Medium", 3600),
    ]
    assert_rows_equal(
        trends.time_in_congestion(facts).drop("camera_id"),
        [*durations, (TUESDAY, "Low", 3600)],
    )


def test_interpolates_gaps_of_up_to_six_hours(spark):
    filled_df = trends.fill_hourly_gaps(
        make_facts_df(spark, *make_frame_series((at(21), 0), (at(27), 12), (at(34), 5)))
    )
    interpolated = [(at(21 + n), 2.0 * n) for n in range(7)]
    assert filled_df.count() == 48
    assert_rows_equal(
        filled_df.dropna().select("hour_start", "avg_total"),
        [*interpolated, (at(34), 5.0)],
    )


def test_status_board_and_location_as_of_join_include_boundary_timestamp(spark):
    facts = make_facts_df(
        spark,
        *make_frame_series(
            (at(0, -1), 1), (at(8, -1), 2), (at(8), 15), (at(8, 1), 8), (at(30), 9)
        ),
    )
    history = [(1, "c", "old", 1.0, 1.0, BASE_DATE), (2, "c", "new", 1.0, 1.0, at(8))]
    cameras = create_local_dataframe(spark, history, schemas.CAMERAS)
    status_df = trends.camera_status_board(facts, cameras, at(8))
    assert_rows_equal(status_df, [("c", "new", "e2", at(8), 15, "Medium", 0)])
    location_totals = [
        row[1:4] for row in trends.traffic_by_location_as_of(facts, cameras).collect()
    ]
    assert_rows_equal(location_totals, [(None, 1, 1), ("old", 1, 2), ("new", 3, 32)])


def test_cameras_within_500_metres_are_neighbours(spark):
    longitudes = {"a": 1.0, "b": 1 + NEAR, "c": 1 + 2 * NEAR, "d": 1 + 2 * NEAR + FAR}
    cameras = make_cameras_df(
        spark, {camera_id: (0.0, lon) for camera_id, lon in longitudes.items()}
    )
    totals = {"a": [45, 30, 15], "b": [50, 60, 70], "c": [44, 45], "d": [0, 45, 44]}
    frames = [
        rows
        for camera_id in totals
        for rows in make_frame_series(
            *[(at(hour), n) for hour, n in enumerate(totals[camera_id])],
            camera=camera_id,
        )
    ]
    facts = make_facts_df(spark, *frames)
    distance_m = NEAR * METRES_PER_DEGREE
    assert_rows_equal(
        spatial.neighbour_correlation(facts, cameras),
        [("a", "b", distance_m, 3, -1.0), ("b", "c", distance_m, 2, None)],
    )
    assert_rows_equal(
        spatial.camera_corridors(cameras),
        [("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1), ("d", "d", 1, 0)],
    )
    expected_clusters = [("a", at(0), at(2), 3, 5), ("d", at(1), at(1), 1, 1)]
    assert_rows_equal(spatial.jam_clusters(facts, cameras), expected_clusters)
    assert_rows_equal(
        spatial.traffic_grid(facts, cameras).filter("hour_of_day = 0"),
        [(0, 100, 0, 3, 3, 139 / 3, 2 / 3), (0, 101, 0, 1, 1, 0.0, 0.0)],
    )


def test_coordinate_validation_bounds_are_inclusive(spark):
    coordinates = {
        "pole": (90.0, -180.0),
        "over": (90.01, 1.0),
        "origin": (0.0, 0.0),
        "c": (math.nan, 1.0),
    }
    assert_rows_equal(
        quality.validate_cameras(
            make_cameras_df(spark, coordinates),
            make_facts_df(spark, *make_frame_series((BASE_DATE, 1), (BASE_DATE, 1))),
        ),
        [
            ("over", "out_of_range", 0),
            ("origin", "zero_coordinates", 0),
            ("c", "missing_coordinates", 2),
        ],
    )


def test_duplicate_load_is_double_counted_in_reports_but_deduplicated_in_frames(spark):
    loads = [
        frame("e", "c", BASE_DATE, [3, 1], ms=20),
        frame("e", "c", BASE_DATE, [2, 4, 0, 0, 0, 7], ms=9),
    ]
    facts = make_facts_df(spark, *loads)
    assert_rows_equal(
        frame_counts_wide(facts), [("e", "c", BASE_DATE, 3, 4, 0, 0, 0, 7, 14, 9)]
    )
    assert_rows_equal(
        quality.duplicate_load_impact(facts), [("c", 8, 2, 1, 17, 14, 3 / 14)]
    )
    rollup = rollups.daily_traffic_rollup(
        make_facts_df(spark, loads[0], loads[0])
    ).drop("grain")
    by_type = [(MONDAY, "c", 1, 2, 1, 6, 20.0), (MONDAY, "c", 2, 2, 1, 2, 20.0)]
    subtotals = [
        (*key, None, 4, 1, 8, 20.0)
        for key in ((MONDAY, "c"), (MONDAY, None), (None, None))
    ]
    assert_rows_equal(rollup, by_type + subtotals)


def test_integrity_check_reports_unmatched_join_keys(spark):
    star = make_small_star_schema(spark)
    assert_rows_equal(
        quality.star_integrity(
            star._replace(facts=star.facts.filter("event_id != 'e1'"))
        ),
        [
            ("unregistered_camera", "CAM-UNKNOWN", 5, 70),
            ("idle_camera", "idle", 0, 0),
            ("image_without_facts", "i-e1", 0, 0),
        ],
    )


def test_reconciles_lake_with_queue_and_catalog(spark):
    objects = make_lake_df(
        spark, fine=b"12345", short=b"1234", blank=None, stray=b"1", e0=b"1"
    )
    messages = [
        message(n, key) for n, key in enumerate(["fine", "short", "blank", "gone"])
    ]
    events = get_valid_events(
        create_local_dataframe(spark, messages, schemas.QUEUE_MESSAGES)
    )
    assert_rows_equal(
        lake.reconcile_lake(objects, events, make_images_df(spark, BASE_DATE)).drop(
            "bucket"
        ),
        [
            ("short", "size_mismatch", 5, 4),
            ("blank", "unreadable", 5, None),
            ("stray", "orphan", None, 1),
            ("gone", "missing", 5, None),
        ],
    )


def test_review_sample_selects_images_with_lowest_salted_hash(spark):
    facts = make_facts_df(spark, *make_frame_series(*[(BASE_DATE, 1)] * 12))
    images = make_images_df(spark, *[BASE_DATE] * 12)
    ranked_by_hash = sorted(
        (hashlib.sha256(b"review:i-e%d" % n).digest(), f"i-e{n}") for n in range(12)
    )
    sample = quality.review_sample(facts, images).select("image_id", "sample_weight")
    assert_rows_equal(sample, [(image_id, 2.4) for _, image_id in ranked_by_hash[:5]])


def test_resent_uploads_match_on_camera_capture_time_and_content(spark):
    rows = [request(n, at(n)) for n in (1, 2, 3)]
    rows += [
        request(4, BASE_DATE, image=b"ac"),
        request(5, BASE_DATE, "d"),
        request(6, BASE_DATE, captured="noon"),
    ]
    rows += [request(n, BASE_DATE, image=b"") for n in (7, 8)]
    resent_df = resent_uploads(
        create_local_dataframe(spark, rows, schemas.UPLOAD_REQUESTS)
    )
    assert_rows_equal(resent_df, [(1, "c", 3, at(1), at(3), 4)])


def test_confidence_threshold_is_inclusive(spark):
    results = create_local_dataframe(
        spark, [result(1, 15, confidence=0.5)], schemas.DETECTOR_RESULTS
    )
    assert_rows_equal(
        detection.confidence_threshold_sweep(results, [50, 51]),
        [("c", 50, 1, 15, 0, 0), ("c", 51, 1, 0, 15, 1)],
    )


def test_rejects_file_size_overflowing_int64_as_integer_or_double(spark):
    sizes = [2**63 - 1, 2**63, float(2**63), math.nextafter(2**63, 0)]
    rows = [message(n, "e", file_size_bytes=size) for n, size in enumerate(sizes)]
    decoded_df = decode_event(
        create_local_dataframe(spark, rows, schemas.QUEUE_MESSAGES)
    )
    expected_reasons = [(0, None), (1, "bad_size"), (2, "bad_size"), (3, None)]
    assert_rows_equal(decoded_df.select("delivery_seq", "reason"), expected_reasons)


def test_upload_queued_after_exactly_ten_seconds_is_not_late(stream, warehouse, run):
    requests = stream(
        schemas.UPLOAD_REQUESTS, *[request(n, at(24, -5)) for n in range(4)]
    )
    delays = [0, 10, 10.000001, -0.000001]
    log_rows = [
        (n, "publish", True, "i", None, at(24, delay - 5))
        for n, delay in enumerate(delays)
    ]
    alert_table = live_alerts.watch_unqueued_uploads(
        requests, stream(schemas.UPLOAD_LOG, *log_rows), warehouse, run
    )
    assert_rows_equal(alert_table.read().select("request_id"), [(2,), (3,)])


def test_session_continues_across_gap_of_exactly_one_hour(stream, warehouse, run):
    times = [at(23.5), at(24.5), at(25.5) + timedelta.resolution]
    requests = stream(schemas.UPLOAD_REQUESTS, *map(request, range(3), times))
    sessions = views.track_camera_sessions(requests, warehouse, run)
    assert_rows_equal(
        sessions.read(), [("c", *times[:2], 2, 4), ("c", times[2], times[2], 1, 2)]
    )


def test_stuck_zero_alert_fires_only_on_fifth_consecutive_empty_result(
    stream, warehouse, run
):
    totals = [0, 0, 0, 0, 1, 0, 7, 0, 0, 0, 0]
    rows = [
        result(n, total, at(n), error="lost" if total == 7 else None)
        for n, total in enumerate(totals)
    ]
    alert_table = live_alerts.watch_stuck_zeros(
        stream(schemas.DETECTOR_RESULTS, *rows), warehouse, run
    )
    assert_rows_equal(alert_table.read(), [(9, "c", at(5), at(9), 1)])


def test_congestion_window_requires_two_on_time_frames_averaging_45(
    stream, warehouse, run
):
    rows = [
        result(1, 44, at(8)),
        result(2, 46, at(9, -1), lead=-3600),
        result(3, 43, at(9)),
    ]
    rows += [result(4, 0, at(8.5), lead=-3601), result(5, 0, at(8.5), lead=301)]
    alert_table = live_alerts.watch_congestion(
        stream(schemas.DETECTOR_RESULTS, *rows), warehouse, run
    )
    assert_rows_equal(alert_table.read(), [("c", at(8), 2, 45.0, 46)])


def test_camera_status_tolerates_forward_clock_skew_of_up_to_one_day(
    stream, warehouse, run
):
    rows = [result(1, 15, at(8), lead=86400), result(2, 50, at(9), lead=86401)]
    rows += [result(3, 3, at(7)), result(4, 50, at(10), error="lost")]
    status = views.track_camera_status(
        stream(schemas.DETECTOR_RESULTS, *rows), warehouse, run
    )
    assert_rows_equal(status.read(), [("c", 4, 1, "e1", at(8), 15, "Medium")])


def test_streaming_hourly_windows_are_end_exclusive(stream, warehouse, run):
    rows = sum(make_frame_series((at(23), 2), (at(24, -1), 5), (at(24), 9)), [])
    counts = views.track_hourly_counts(
        stream(schemas.FACTS, *rows), warehouse, run
    ).read()
    expected = [(at(23), "c", 1, 2, 7, 5), (at(24), "c", 1, 1, 9, 9)]
    assert_rows_equal(counts.filter("vehicle_type_id = 1"), expected)


def test_deduplication_keeps_first_valid_delivery(stream, warehouse, run):
    rows = [
        message(1, "e", bucket=None),
        message(2, "e", camera_id=None),
        message(3, "e"),
    ]
    first_deliveries = views.pass_first_deliveries(
        stream(schemas.QUEUE_MESSAGES, *rows), warehouse, run
    )
    assert_rows_equal(
        first_deliveries.read(),
        [("e", 2, at(9), "i-e", "CAM-UNKNOWN", at(9).isoformat())],
    )
