"""Pre-aggregated rollups that let the dashboard avoid scanning the raw fact table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.domain import CONGESTION_LEVELS
from roadflow.functions.times import to_calendar_date, hour_start
from roadflow.functions.traffic import congestion_level
from roadflow.operators.ranks import build_histogram, nearest_rank_percentiles
from roadflow.sources.scratch import truncate_lineage

HOURLY_KEY = ["camera_id", "hour_start"]
_LEVEL_COUNT_COLUMNS = {f"{level.lower()}_frames": level for level in CONGESTION_LEVELS}

DAILY_GRAINS = {
    "type": ("capture_date", "camera_id", "vehicle_type_id"),
    "camera": ("capture_date", "camera_id"),
    "day": ("capture_date",),
    "all": (),
}

# 2 ** 14 registers: a sketch takes 16 KB at most and has a standard error of 0.8%.
SKETCH_PRECISION = 14


def _aggregate_at_grains(
    df: DataFrame, grains: Mapping[str, tuple], *measures: Column
) -> DataFrame:
    """Aggregate by grouping sets. `grains` must list the finest first; empty input gives no rows."""
    group_cols = list(next(iter(grains.values())))

    def get_grouping_id(grain: tuple) -> int:
        return int("".join("0" if column in grain else "1" for column in group_cols), 2)

    grouping_sets = [list(grain) for grain in grains.values()]
    grouped = df.groupingSets(grouping_sets, *group_cols).agg(
        *measures, F.grouping_id().alias("grain")
    )
    when_clauses = " ".join(
        f"WHEN {get_grouping_id(grain)} THEN '{name}'" for name, grain in grains.items()
    )
    return grouped.selectExpr(
        f"CASE grain {when_clauses} END AS grain", *grouped.columns[:-1]
    )


def hourly_camera_rollup(frames: DataFrame) -> DataFrame:
    """Aggregate frames by camera and hour. The input must have a `total` column."""
    level = congestion_level(F.col("total"))
    return frames.groupBy(
        "camera_id", hour_start("captured_at").alias("hour_start")
    ).agg(
        F.count("*").alias("frames"),
        F.sum("total").alias("total_vehicles"),
        F.max("total").alias("max_total"),
        *[
            F.count_if(level == value).alias(name)
            for name, value in _LEVEL_COUNT_COLUMNS.items()
        ],
    )


def combine_hourly_rollups(rollups: DataFrame) -> DataFrame:
    """Merge partial rollups into one row per camera and hour."""
    return rollups.groupBy(*HOURLY_KEY).agg(
        *[F.sum(name).alias(name) for name in ("frames", "total_vehicles")],
        F.max("max_total").alias("max_total"),
        *[F.sum(name).alias(name) for name in _LEVEL_COUNT_COLUMNS],
    )


def _count_distinct_events(dated_facts: DataFrame) -> DataFrame:
    """Return partial `distinct_events` counts that sum to the exact count per `DAILY_GRAINS` group.

    A distinct count by vehicle type would shuffle every fact row. Instead, each event's types are
    encoded as a bitmask, which typically reduces five rows to one.
    """
    camera_day_cols = DAILY_GRAINS["camera"]
    events = dated_facts.groupBy(
        *camera_day_cols, "event_id", F.expr("vehicle_type_id & ~7 AS first_type")
    ).agg(F.expr("bit_or(shiftleft(1, int(vehicle_type_id & 7))) AS types"))
    type_counts = (
        events.groupBy(*camera_day_cols, "first_type", "types")
        .agg(F.count("*").alias("distinct_events"))
        .withColumn("bit", F.expr("explode(sequence(0, 7))"))
        .filter("getbit(types, bit) = 1")
        .selectExpr(
            "'type' grain",
            *camera_day_cols,
            "first_type + bit vehicle_type_id",
            "distinct_events",
        )
    )
    subtotal_grains = {
        name: grain for name, grain in DAILY_GRAINS.items() if name != "type"
    }
    distinct_count = F.count_distinct("event_id").alias("distinct_events")
    # This always-true filter stops `types` being pruned, so both branches reuse the same shuffle.
    subtotals = _aggregate_at_grains(
        events.filter("types > 0"), subtotal_grains, distinct_count
    )
    return type_counts.unionByName(subtotals, allowMissingColumns=True)


def daily_traffic_rollup(facts: DataFrame) -> DataFrame:
    """Aggregate facts by day, camera and vehicle type, with subtotals and a grand total."""
    dated_facts = facts.withColumn("capture_date", to_calendar_date("captured_at"))
    base_rollup = dated_facts.groupBy(*DAILY_GRAINS["type"]).agg(
        F.count("*").alias("fact_rows"),
        F.sum("vehicle_count").alias("total_count"),
        F.sum("inference_time_ms").alias("total_ms"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("fact_rows", "total_count", "total_ms")
    ]
    return (
        _aggregate_at_grains(base_rollup, DAILY_GRAINS, *sum_exprs)
        .unionByName(_count_distinct_events(dated_facts), allowMissingColumns=True)
        .groupBy("grain", *DAILY_GRAINS["type"])
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("fact_rows", "distinct_events", "total_count")
            ],
            F.expr("sum(total_ms) / sum(fact_rows) AS avg_inference"),
        )
    )


def frame_sketches(facts: DataFrame) -> DataFrame:
    """Compute a row count and a mergeable HyperLogLog sketch of event IDs per camera and day."""
    return facts.groupBy(
        "camera_id", to_calendar_date("captured_at").alias("capture_date")
    ).agg(
        F.count("*").alias("fact_rows"),
        F.hll_sketch_agg("event_id", SKETCH_PRECISION).alias("sketch"),
    )


def approx_distinct_frames(sketches: DataFrame) -> DataFrame:
    """Estimate distinct event counts per camera and day, per camera, per day and overall."""
    grains = {
        "camera_day": ("camera_id", "capture_date"),
        "camera": ("camera_id",),
        "day": ("capture_date",),
        "all": (),
    }
    return _aggregate_at_grains(
        sketches,
        grains,
        F.sum("fact_rows").alias("fact_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_frames"),
    )


def inference_percentiles(facts: DataFrame) -> DataFrame:
    """Compute p50, p95, p99 and maximum inference time per camera and overall.

    Times are integer milliseconds, so a histogram is as compact as a sketch and gives exact results.
    """
    camera_histogram = build_histogram(facts, ["camera_id"], "inference_time_ms")
    scopes_sql = (
        "array(named_struct('camera_id', camera_id), named_struct('camera_id', NULL))"
    )
    scope_histogram = truncate_lineage(
        camera_histogram.selectExpr(
            f"explode({scopes_sql}) AS scope", "inference_time_ms", "weight"
        )
        .groupBy("scope", "inference_time_ms")
        .agg(F.sum("weight").alias("weight"))
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    return nearest_rank_percentiles(
        scope_histogram, "scope", "inference_time_ms", percentiles
    ).selectExpr(
        "if(scope.camera_id IS NULL, 'all', 'camera') AS grain",
        "scope.camera_id",
        "size AS fact_rows",
        *percentiles,
    )
