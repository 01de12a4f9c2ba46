"""Plans for the dashboard panels and printed reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas
from roadflow.jobs import pictures, publishing
from roadflow.operators import dimensions, lake, reports
from roadflow.plans.common import new_warehouse
from roadflow.sources.inputs import Tables
from roadflow.sources.scratch import materialize, scratch_path


def traffic_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPIs: camera, image and vehicle totals, and mean inference time."""
    tables = Tables(spark, folder)
    return reports.kpis(tables.facts, tables.images, tables.cameras)


def traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total and mean count per camera and vehicle type."""
    tables = Tables(spark, folder)
    return reports.traffic_summary(tables.facts, tables.cameras, tables.vehicle_types)


def vehicle_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each camera's vehicle types sorted by total count, with the mean per frame."""
    tables = Tables(spark, folder)
    return reports.vehicle_summary(tables.facts, tables.cameras, tables.vehicle_types)


def vehicle_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total count per vehicle type across registered cameras."""
    tables = Tables(spark, folder)
    return reports.vehicle_mix(tables.facts, tables.cameras, tables.vehicle_types)


def congestion_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Count frames per camera and congestion level."""
    return reports.congestion_frames(Tables(spark, folder).facts)


def congestion_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each congestion level's share of a camera's frames as a formatted percentage."""
    return reports.congestion_distribution(Tables(spark, folder).facts)


def congestion_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of frames at each congestion level across all cameras."""
    return reports.congestion_mix(Tables(spark, folder).facts)


def traffic_time_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vehicle total and mean inference time per camera and capture second."""
    tables = Tables(spark, folder)
    return reports.traffic_time_series(tables.facts, tables.cameras)


def image_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List processed images with camera, congestion level, total and label, newest first."""
    tables = Tables(spark, folder)
    return reports.image_catalog(tables.facts, tables.images, tables.cameras)


def latest_images(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most recently uploaded images."""
    return reports.latest_images(Tables(spark, folder).images)


def latest_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten latest fact rows with their vehicle type names."""
    tables = Tables(spark, folder)
    return reports.latest_flow(tables.facts, tables.vehicle_types)


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalize facts with camera location and vehicle type name, for tools that cannot join."""
    tables = Tables(spark, folder)
    joined = dimensions.star_join(tables.facts, tables.cameras, tables.vehicle_types)
    return joined.select(*schemas.FACTS.names, "location", "vehicle_type_name")


def camera_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return each camera's current location and coordinates, as stored."""
    return dimensions.camera_list(Tables(spark, folder).cameras)


def camera_map(
    spark: SparkSession, folder: str, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Return cameras for the selector and map, with columns renamed to any display `headers`."""
    return dimensions.apply_display_headers(
        dimensions.camera_map(Tables(spark, folder).cameras), headers or {}
    )


def mappable_cameras(spark: SparkSession, folder: str) -> DataFrame:
    """Return cameras that have both latitude and longitude, for use as map markers."""
    return dimensions.mappable_cameras(Tables(spark, folder).cameras)


def camera_dashboard(
    spark: SparkSession, folder: str, camera_id: str | None = "CAM-HUB-0001"
) -> DataFrame:
    """Return the dashboard panels for one camera, or for all cameras if `camera_id` is None."""
    return reports.camera_dashboard(Tables(spark, folder).star(), camera_id)


def frame_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch each camera's latest image from the lake, with its counts by vehicle type."""
    tables = Tables(spark, folder)
    star = tables.star()
    latest_images_df = materialize(
        lake.get_latest_image_per_camera(star), "newest-images"
    )
    return lake.get_selected_image_details(latest_images_df, star, tables.lake_objects)


def export_frame_pictures(spark: SparkSession, folder: str) -> DataFrame:
    """Export every image in the viewer to a file and return each image's export status."""
    tables = Tables(spark, folder)
    path = scratch_path(spark, "pictures")
    manifest = pictures.export_pictures(tables.star(), tables.lake_objects, path)
    file_cols = ("file_name", "file_bytes", "file_sha256")
    return manifest.select(
        "camera_id", "image_id", "s3_uri", "total_vehicles", "status", *file_cols
    )


def fetch_images_by_uri(spark: SparkSession, folder: str) -> DataFrame:
    """Look up every cataloged image in the lake by its URI."""
    tables = Tables(spark, folder)
    return lake.fetch_images_by_uri(tables.images, tables.lake_objects)


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six dashboard datasets and return a control total for each."""
    return publishing.refresh_dashboard(
        new_warehouse(spark), Tables(spark, folder).star()
    )


def warehouse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five warehouse check reports and return their numbered lines."""
    written_reports = publishing.write_warehouse_report(
        new_warehouse(spark), Tables(spark, folder).star()
    )
    return publishing.build_report_lines(written_reports)
