"""Tests for the reports, using a six-frame dataset with hand-calculated expected values."""

import pytest

from roadflow.jobs import publishing
from roadflow.operators import dimensions, lake, reports
from tests.samples import at, make_lake_df, make_image, make_small_star_schema
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def star(spark):
    return make_small_star_schema(spark)


def test_kpis_include_idle_and_unregistered_cameras(star):
    assert_rows_equal(
        reports.kpis(star.facts, star.images, star.cameras), [(3, 6, 188, 26.7)]
    )


def test_vehicle_summary_drops_unregistered_cameras_and_counts_empty_frames(star):
    rows = reports.vehicle_summary(
        star.facts, star.cameras, star.vehicle_types
    ).collect()
    assert (len(rows), sum(row.total_count for row in rows)) == (10, 118)
    assert rows[0] == ("north", "north road", "Motorcycle", 64, 21.33)
    assert ("south", "south road", "Car", 5, 2.5) in rows


def test_congestion_distribution_and_mix(star):
    expected = [
        ("CAM-UNKNOWN", "High", 1, "100%"),
        ("north", "Medium", 2, "66.67%"),
        ("north", "High", 1, "33.33%"),
        ("south", "Low", 2, "100%"),
    ]
    assert_rows_equal(
        reports.congestion_distribution(star.facts), expected, ordered=True
    )
    assert_rows_equal(reports.congestion_mix(star.facts, "south"), [("Low", 2, 1.0)])


def test_time_series_aggregates_frames_in_same_second(star):
    rows = reports.traffic_time_series(star.facts, star.cameras).collect()
    assert len(rows) == 4 and rows[1] == (at(12), "north", "north road", 59, 25.0)


def test_image_catalog_formats_frame_label(star):
    latest_row = reports.image_catalog(star.facts, star.images, star.cameras).first()
    assert latest_row.frame_label == (
        "south | south road | 2026-01-06 00:00:04 (Xe đếm được: 0, Ùn tắc: Low)"
    )


def test_dashboard_defaults_to_all_cameras(star):
    amounts = {
        (r.panel, r.item): r.amount for r in reports.camera_dashboard(star).collect()
    }
    assert amounts["vehicle_mix", "Motorcycle"] == 72
    assert amounts["congestion_mix", "High"] == 2
    assert amounts["time_series", "2026-01-05 12:00:00"] == 59


def test_dashboard_shows_only_congestion_and_kpis_for_unregistered_camera(star):
    assert_rows_equal(
        reports.camera_dashboard(star, "CAM-UNKNOWN"),
        [("congestion_mix", "High", 1), ("kpis", "total_vehicles", 188)],
    )


def test_display_headers_support_special_characters(star):
    headers = {"camera_id": "Caméra n°", "latitude": "Lat. (°)"}
    display_df = dimensions.apply_display_headers(
        dimensions.mappable_cameras(star.cameras), headers
    )
    assert display_df.columns == ["Caméra n°", "location", "Lat. (°)", "longitude"]
    assert display_df.count() == 2


@pytest.mark.parametrize(("key", "size"), [("e'6", 5), ("other", None)])
def test_image_breakdown_returns_counts_with_or_without_lake_object(
    spark, star, key, size
):
    rows = lake.get_image_breakdown(
        star, make_lake_df(spark, **{key: make_image(2)}), "i-e'6"
    ).collect()
    assert [row.vehicle_count for row in rows] == [40, 20, 7, 2, 1]
    assert {row.image_bytes for row in rows} == {size}


def test_image_id_is_safe_from_sql_injection(spark, star):
    assert lake.get_image_breakdown(
        star, make_lake_df(spark, e1=b""), "x' OR '1' = '1"
    ).isEmpty()


def test_dashboard_refresh_overwrites_previous_output(warehouse, star):
    publishing.refresh_dashboard(warehouse, star)
    filtered_star = star._replace(facts=star.facts.filter("camera_id = 'south'"))
    totals = {
        row[0]: row[1:]
        for row in publishing.refresh_dashboard(warehouse, filtered_star).collect()
    }
    assert (totals["kpis"], totals["image_catalog"]) == ((1, 14), (2, 14))
    assert warehouse.table("dashboard/traffic_summary").read().count() == 5
