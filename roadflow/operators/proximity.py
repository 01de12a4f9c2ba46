"""Spatial joins that find cameras within a given radius of each other.

Positions are 3D points, indexed by a hierarchical grid of cubes with edges based on the radius:

    block   2 radii      the search sphere around a point intersects at most eight
    cell    1/2 radius   all points in a cell are within the radius of each other
    patch   1/16 radius
    site    one exact position, with any number of cameras
"""

from functools import reduce
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.geo import (
    AXES,
    chord_length,
    to_ecef,
    chord_to_great_circle_distance,
)
from roadflow.operators.keys import join_skewed_lookup
from roadflow.sources.scratch import materialize

LEVELS = ("block", "cell", "patch", "site")
_PATCHES_PER_RADIUS = 16
# Base-2 logarithm of the cube edge length at each level, measured in patches.
_EDGE_BITS = {"block": 5, "cell": 3, "patch": 0}
# Dense blocks are salted into buckets of about this many cameras for the pairwise join.
_CAMERAS_PER_SHARE = 256


def _cube_id_sql(
    level: str, radius_m: float, offsets: tuple[int, ...] = (0, 0, 0)
) -> str:
    """Build SQL for the id of the cube containing a point shifted by `offsets` whole patches."""
    patch_edge_m = chord_length(radius_m) / _PATCHES_PER_RADIUS
    indices_sql = ", ".join(
        f"string(shiftright(floor({axis} / {patch_edge_m!r}D) + {offset}, {_EDGE_BITS[level]}))"
        for axis, offset in zip(AXES, offsets)
    )
    return f"concat_ws(' ', '{level}', {indices_sql})"


def _blocks_within_radius(radius_m: float) -> Column:
    corners = product((-_PATCHES_PER_RADIUS, _PATCHES_PER_RADIUS), repeat=len(AXES))
    return F.expr(
        f"array({', '.join(_cube_id_sql('block', radius_m, corner) for corner in corners)})"
    )


def _vector_norm(component: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL template for its component on each `{axis}`."""
    squares = [f"pow({component.format(axis=axis)}, 2)" for axis in AXES]
    return F.expr(f"sqrt({' + '.join(squares)})")


def _repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input with high fan-out. A fixed count prevents AQE coalescing."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def locate(cameras: DataFrame, radius_m: float) -> DataFrame:
    """Return each geolocated camera's ECEF position along `AXES` and cube ids at all `LEVELS`."""
    return cameras.withColumns(to_ecef()).selectExpr(
        "camera_id",
        *AXES,
        *[f"{_cube_id_sql(level, radius_m)} AS {level}" for level in _EDGE_BITS],
        "concat_ws(' ', 'site', string(latitude), string(longitude)) AS site",
    )


def find_pairs_within_radius(
    positions: DataFrame, radius_m: float, payload: DataFrame
) -> DataFrame:
    """Return every pair `camera_a` < `camera_b` within the radius, with its `distance_m`.

    `payload` has `camera_id` and one other column, which is added to each pair as `a` and `b`. It
    is joined before the cameras are partitioned by block, so pairs are formed after the last shuffle.
    """
    salt_counts = positions.groupBy("block").agg(
        F.ceil(F.count("*") / _CAMERAS_PER_SHARE).alias("shares")
    )
    enriched = positions.join(payload.toDF("camera_id", "cargo"), "camera_id", "left")
    candidates = join_skewed_lookup(enriched, salt_counts, "block").selectExpr(
        "camera_id AS camera_b",
        "cargo AS b",
        "block",
        "pmod(xxhash64(camera_id), shares) AS share",
        *[f"{axis} AS other_{axis}" for axis in AXES],
    )
    query_points = join_skewed_lookup(
        enriched.withColumn("block", F.explode(_blocks_within_radius(radius_m))),
        salt_counts,
        "block",
    )
    query_points = query_points.selectExpr(
        "camera_id AS camera_a",
        "cargo AS a",
        "block",
        "explode(sequence(0, shares - 1)) AS share",
        *AXES,
    )
    chord = _vector_norm("{axis} - other_{axis}")
    return (
        _repartition_for_fanout(query_points, "block", "share")
        .join(candidates, ["block", "share"])
        .filter(F.expr("camera_a < camera_b") & (chord <= chord_length(radius_m)))
        .select(
            "camera_a",
            "camera_b",
            chord_to_great_circle_distance(chord).alias("distance_m"),
            "a",
            "b",
        )
    )


def find_cubes_within_radius(positions: DataFrame, radius_m: float) -> DataFrame:
    """Return each site's neighbourhood, itself included, as disjoint cubes fully within the radius.

    Each row has a `site` and its `cell`, and a `cube` with its `other_cell` and `cameras` count.
    Only cubes that cross the radius boundary are subdivided, so a dense cluster of cameras is
    counted as one row and never expanded into pairs.
    """
    parent_child_sql = ", ".join(
        f"{parent}, {child}" for parent, child in pairwise(LEVELS)
    )
    bounds = [
        F.expr(f"{agg_name}({axis}) AS {agg_name}_{axis}")
        for axis in AXES
        for agg_name in ("min", "max")
    ]
    cubes = materialize(
        positions.selectExpr(
            "cell AS other_cell", *AXES, f"stack(3, {parent_child_sql}) (parent, cube)"
        )
        .groupBy("parent", "cube", "other_cell")
        .agg(F.count("*").alias("cameras"), *bounds),
        "cubes",
    )
    max_chord_m = chord_length(radius_m)
    intersects = (
        _vector_norm("greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)")
        <= max_chord_m
    )
    is_contained = (
        _vector_norm("greatest({axis} - min_{axis}, max_{axis} - {axis})")
        <= max_chord_m
    )

    site_columns = ["site", "cell", *AXES]
    sites = _repartition_for_fanout(positions.select(*site_columns).distinct(), "site")
    frontier = sites.withColumn("parent", F.explode(_blocks_within_radius(radius_m)))
    matches_by_level = []
    for _ in LEVELS[1:]:
        candidates = frontier.join(cubes, "parent").filter(intersects)
        matches_by_level.append(
            candidates.filter(is_contained).select(
                "site", "cell", "cube", "other_cell", "cameras"
            )
        )
        frontier = candidates.filter(~is_contained).selectExpr(
            *site_columns, "cube AS parent"
        )
    return reduce(DataFrame.unionByName, matches_by_level)
