"""Geospatial traffic analysis: grid cells, neighbouring cameras, corridors and jam clusters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.domain import NEIGHBOUR_RADIUS_M
from roadflow.functions.geo import clean_coordinate
from roadflow.functions.times import HOUR_SECONDS, to_calendar_date, epoch_seconds
from roadflow.functions.traffic import is_high
from roadflow.operators.components import with_component
from roadflow.operators.dimensions import get_geolocated_cameras
from roadflow.operators.frames import (
    compute_frame_totals,
    aggregate_hourly_traffic,
    aggregate_traffic_by,
)
from roadflow.operators.keys import join_skewed_lookup
from roadflow.operators.proximity import (
    LEVELS,
    find_pairs_within_radius,
    find_cubes_within_radius,
    locate,
)
from roadflow.sources.scratch import truncate_lineage, materialize


def traffic_grid(
    facts: DataFrame, cameras: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Aggregate traffic and congestion by grid cell and hour of day."""
    cell_cols = [
        F.floor(clean_coordinate(column) * cells_per_degree).cast("int").alias(name)
        for name, column in (("cell_lat", "latitude"), ("cell_lon", "longitude"))
    ]
    return (
        aggregate_traffic_by(
            compute_frame_totals(facts), hour_of_day=F.hour("captured_at")
        )
        .join(get_geolocated_cameras(cameras), "camera_id")
        .groupBy(*cell_cols, "hour_of_day")
        .agg(
            F.count("*").alias("cameras"),
            F.sum("frames").alias("frames"),
            (F.sum("vehicles") / F.sum("frames")).alias("avg_total"),
            (F.sum("high_frames") / F.sum("frames")).alias("high_share"),
        )
    )


def neighbour_correlation(
    facts: DataFrame,
    cameras: DataFrame,
    radius_m: float = NEIGHBOUR_RADIUS_M,
    min_hours: int = 3,
) -> DataFrame:
    """Compute the Pearson correlation of neighbouring cameras' mean totals over shared hours.

    Each camera's time series is packed into one map keyed by day, so its size is bounded by the date
    range. Pairs are joined and their series exploded directly into the partial aggregation, so only
    one row per pair is shuffled.
    """
    hourly_means_sql = ", ".join(
        f"max(if(hour = {hour}, avg_total, NULL))" for hour in range(24)
    )
    hourly_series = (
        aggregate_traffic_by(
            compute_frame_totals(facts),
            day=to_calendar_date("captured_at"),
            hour=F.hour("captured_at"),
        )
        .groupBy("camera_id", "day")
        .agg(F.expr(f"array({hourly_means_sql}) AS means"))
        .groupBy("camera_id")
        .agg(F.expr("map_from_entries(collect_list(struct(day, means))) AS days"))
    )
    indexed_cameras = locate(get_geolocated_cameras(cameras), radius_m)
    pair_cols = ["camera_a", "camera_b", "distance_m"]
    shared_days_sql = (
        "array_compact(map_values(map_zip_with(a, b, (day, a, b) -> arrays_zip(a, b))))"
    )
    is_defined = F.expr(
        f"count(a) >= {min_hours:d} AND min(a) < max(a) AND min(b) < max(b)"
    )
    # The built-in `corr` raises on a constant series in ANSI mode.
    pearson = F.expr("try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))")
    return (
        find_pairs_within_radius(
            indexed_cameras, radius_m, materialize(hourly_series, "hourly-series")
        )
        .selectExpr(*pair_cols, f"inline_outer(flatten({shared_days_sql})) AS (x, y)")
        .selectExpr(*pair_cols, "nvl2(y, x, NULL) AS a", "nvl2(x, y, NULL) AS b")
        .groupBy(*pair_cols)
        .agg(
            F.count("a").alias("shared_hours"),
            F.when(is_defined, pearson).alias("correlation"),
        )
    )


def camera_corridors(
    cameras: DataFrame, radius_m: float = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Group geolocated cameras into connected components, identified by their smallest camera ID.

    All cameras in a cell are neighbours, so components are computed on the graph of cells. Each
    cell has a bounded number of edges, regardless of how many cameras it contains.
    """
    indexed_cameras = truncate_lineage(
        locate(get_geolocated_cameras(cameras), radius_m)
    )
    nearby_cells = truncate_lineage(
        find_cubes_within_radius(indexed_cameras, radius_m)
        .groupBy("site", "cell", "other_cell")
        .agg(F.sum("cameras").alias("cameras"))
    )
    neighbour_counts = nearby_cells.groupBy("site").agg(
        (F.sum("cameras") - 1).alias("neighbours")
    )
    members = with_component(
        indexed_cameras.selectExpr("camera_id", "site", "cell AS node"),
        nearby_cells.selectExpr("cell AS a", "other_cell AS b"),
    )
    corridors = members.groupBy("component").agg(
        F.min("camera_id").alias("corridor_id"), F.count("*").alias("corridor_cameras")
    )
    return join_skewed_lookup(
        join_skewed_lookup(members, corridors, "component"), neighbour_counts, "site"
    ).select("camera_id", "corridor_id", "corridor_cameras", "neighbours")


def _build_jam_edges(hotspots: DataFrame, nearby_cubes: DataFrame) -> DataFrame:
    """Build spatial and temporal edges between nodes, each the hotspots of one cell and hour."""
    occupied_cubes = hotspots.select(
        "at", F.explode(F.array(*LEVELS[1:])).alias("cube")
    ).distinct()
    spatial_edges = (
        hotspots.select("at", "site")
        .join(nearby_cubes.filter("cell != other_cell"), "site")
        .join(occupied_cubes, ["at", "cube"])
        .selectExpr("concat(at, cell) AS a", "concat(at, other_cell) AS b")
    )
    temporal_edges = hotspots.selectExpr(
        "camera_id", f"at + {HOUR_SECONDS} AS at", "node AS a"
    ).join(hotspots.selectExpr("camera_id", "at", "node AS b"), ["camera_id", "at"])
    return spatial_edges.unionByName(temporal_edges.select("a", "b"))


def jam_clusters(
    facts: DataFrame, cameras: DataFrame, radius_m: float = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Cluster congested camera-hours (hotspots) that are adjacent in space or time into jams."""
    indexed_cameras = truncate_lineage(
        locate(get_geolocated_cameras(cameras), radius_m)
    )
    hotspots = truncate_lineage(
        aggregate_hourly_traffic(facts)
        .filter(is_high(F.col("avg_total")))
        .select("camera_id", "hour_start", epoch_seconds("hour_start").alias("at"))
        .join(indexed_cameras.select("camera_id", *LEVELS[1:]), "camera_id")
    ).withColumn("node", F.expr("concat(at, cell)"))
    return (
        with_component(
            hotspots,
            _build_jam_edges(
                hotspots, find_cubes_within_radius(indexed_cameras, radius_m)
            ),
        )
        .groupBy("component")
        .agg(
            F.min(F.struct("hour_start", "camera_id")).alias("origin"),
            F.max("hour_start").alias("last_hour"),
            F.count_distinct("camera_id").alias("cameras"),
            F.count("*").alias("spots"),
        )
        .selectExpr(
            "origin.camera_id AS origin_camera",
            "origin.hour_start AS first_hour",
            "last_hour",
            "cameras",
            "spots",
        )
    )
