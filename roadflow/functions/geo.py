"""Geospatial expressions over the camera `latitude` and `longitude` columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def clean_coordinate(column: str) -> Column:
    """Cast a coordinate to double and convert NaN to null."""
    return F.nanvl(F.col(column).cast("double"), F.lit(None))


def has_coordinates_in_range() -> Column:
    """Check that both coordinates are in range; null if any is missing and none is out of range."""
    return clean_coordinate("latitude").between(-90, 90) & clean_coordinate(
        "longitude"
    ).between(-180, 180)


def is_at_origin() -> Column:
    """Check whether both coordinates are zero, as reported by devices without a position fix."""
    return (F.col("latitude") == 0) & (F.col("longitude") == 0)


def has_valid_coordinates() -> Column:
    """Check that the coordinates are present, in range and not (0, 0). Never null."""
    return F.coalesce(has_coordinates_in_range() & ~is_at_origin(), F.lit(False))


def to_ecef() -> dict[str, Column]:
    """Convert to spherical ECEF metres along `AXES`, avoiding pole and antimeridian edge cases."""
    latitude = F.radians(clean_coordinate("latitude"))
    longitude = F.radians(clean_coordinate("longitude"))
    xy_radius = F.cos(latitude) * EARTH_RADIUS_M
    return {
        "x": xy_radius * F.cos(longitude),
        "y": xy_radius * F.sin(longitude),
        "z": F.sin(latitude) * EARTH_RADIUS_M,
    }


def chord_length(distance_m: float) -> float:
    """Convert a great-circle distance to a chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))


def chord_to_great_circle_distance(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in metres."""
    return F.asin(chord / (2 * EARTH_RADIUS_M)) * (2 * EARTH_RADIUS_M)
