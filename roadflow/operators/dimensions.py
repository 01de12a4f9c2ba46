"""Current-row lookups, joins and upserts for the dimension tables.

Dimensions retain superseded rows, so each join first deduplicates the dimension by key. The camera
and image dimensions grow with the deployment and have no broadcast hint: Spark broadcasts them only
while they are small enough. Callers pre-aggregate the facts, which reduces skew from busy cameras.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.geo import clean_coordinate, has_valid_coordinates
from roadflow.functions.rules import first_failed_rule
from roadflow.functions.times import moment
from roadflow.operators.keys import latest_by_key, join_skewed_lookup

CAMERA_ATTRIBUTES = ("location", "latitude", "longitude")
IMAGE_ATTRIBUTES = ("filename", "s3_uri", "file_size_bytes", "mime_type", "uploaded_at")


def _current(dimension: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    if not columns:
        return dimension.select(key).distinct()
    return latest_by_key(dimension.select(key, *columns, "load_seq"), key).drop(
        "load_seq"
    )


def get_current_cameras(cameras: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row for each camera, with its id and the given columns."""
    return _current(cameras, "camera_id", columns)


def get_current_images(images: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row for each image, with its id and the given columns."""
    return _current(images, "image_id", columns)


def get_geolocated_cameras(cameras: DataFrame) -> DataFrame:
    """Return the cameras whose current coordinates are valid."""
    return get_current_cameras(cameras, "latitude", "longitude").filter(
        has_valid_coordinates()
    )


def join_camera_location(df: DataFrame, cameras: DataFrame) -> DataFrame:
    """Add `location`, dropping rows for unregistered cameras."""
    return join_skewed_lookup(df, get_current_cameras(cameras, "location"), "camera_id")


def join_vehicle_type(df: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Add `vehicle_type_name`, dropping rows with unknown type ids."""
    return join_skewed_lookup(df, vehicle_types.distinct(), "vehicle_type_id")


def star_join(df: DataFrame, cameras: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Add both `location` and `vehicle_type_name`."""
    return join_camera_location(join_vehicle_type(df, vehicle_types), cameras)


def join_images(
    df: DataFrame, images: DataFrame, *columns: str, repeated: bool = False
) -> DataFrame:
    """Add image columns to rows aggregated by image, dropping rows with no matching image.

    Set `repeated` if `df` may be skewed on `image_id`. This costs one extra shuffle.
    """
    current = get_current_images(images, *columns)
    return (
        join_skewed_lookup(df, current, "image_id")
        if repeated
        else df.join(current, "image_id")
    )


def get_camera_ids(cameras: DataFrame) -> DataFrame:
    """Return the distinct camera ids, as listed in the camera selector."""
    return get_current_cameras(cameras)


def camera_list(cameras: DataFrame) -> DataFrame:
    """Return each camera's current location and coordinates as stored."""
    return get_current_cameras(cameras, *CAMERA_ATTRIBUTES)


def camera_map(cameras: DataFrame) -> DataFrame:
    """Return the camera list with coordinates as doubles and `on_map` set if both are present."""
    cleaned = camera_list(cameras).withColumns(
        {
            "latitude": clean_coordinate("latitude"),
            "longitude": clean_coordinate("longitude"),
        }
    )
    return cleaned.withColumn(
        "on_map", F.expr("latitude IS NOT NULL AND longitude IS NOT NULL")
    )


def mappable_cameras(cameras: DataFrame) -> DataFrame:
    """Return the cameras that have both coordinates."""
    return camera_map(cameras).filter("on_map").drop("on_map")


def apply_display_headers(report: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Rename columns to display headers, which may contain spaces, dots and non-ASCII letters."""
    return report.toDF(*[headers.get(name, name) for name in report.columns])


def compact_images(images: DataFrame) -> DataFrame:
    """Return the latest row for each image and the number of rows it superseded."""
    replaced_rows = (F.count("*") - 1).alias("replaced_rows")
    versions = images.select("image_id", *IMAGE_ATTRIBUTES, "load_seq")
    return latest_by_key(versions, "image_id", "load_seq", replaced_rows)


def validate_camera_updates(updates: DataFrame) -> DataFrame:
    """Add the rejection `reason` for each update, or null if it is accepted."""
    rules = {
        "no_camera": F.coalesce("camera_id", F.lit("")) == "",
        "no_location": F.isnull("location"),
        "bad_coordinates": ~has_valid_coordinates(),
    }
    return updates.withColumn("reason", first_failed_rule(rules))


def get_accepted_camera_updates(updates: DataFrame, load_time: datetime) -> DataFrame:
    """Return the latest accepted update for each camera as a camera dimension row."""
    accepted = validate_camera_updates(updates).filter("reason IS NULL").drop("reason")
    latest = latest_by_key(accepted, "camera_id", "update_seq")
    return latest.select(
        "camera_id", *CAMERA_ATTRIBUTES, moment(load_time).alias("created_at")
    )


def classify_merge_outcomes(
    dimension: DataFrame, key: str, since_load_seq: int
) -> DataFrame:
    """Label current rows as `inserted`, `replaced` or `kept` by loads after `since_load_seq`."""
    existed = (F.min("load_seq") <= since_load_seq).alias("existed")
    outcome = (
        F.when(F.col("load_seq") <= since_load_seq, "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("inserted")
    )
    current = latest_by_key(dimension, key, "load_seq", existed)
    return current.withColumn("outcome", outcome).drop("load_seq", "existed")
