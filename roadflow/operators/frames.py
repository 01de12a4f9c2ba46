"""Aggregate fact rows to the frame level.

A frame is the set of fact rows with the same event, camera and capture time. Loads can repeat, so
its count for each vehicle type is the maximum across its rows, and its total is the sum of those.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.domain import COUNT_COLUMNS, ROAD_USERS
from roadflow.functions.times import hour_start
from roadflow.functions.traffic import is_high
from roadflow.operators.slices import SLICE_COLUMN, assign_range_slices

FRAME_KEY = ("event_id", "camera_id", "captured_at")
FRAME_ORDER = ("captured_at", "event_id")
PARTIAL_COUNT_COLUMNS = (*COUNT_COLUMNS, "other_count")

_IS_OTHER_TYPE_SQL = (
    f"vehicle_type_id NOT IN {tuple(road_user.type_id for road_user in ROAD_USERS)}"
)
_PARTIAL_TOTAL_SQL = " + ".join(
    f"coalesce({name}, 0L)" for name in PARTIAL_COUNT_COLUMNS
)


def aggregate_partial_counts(
    facts: DataFrame, *extra_aggs: Column, key: tuple[str, ...] = FRAME_KEY
) -> DataFrame:
    """Return one row per frame for the five standard types, plus one per other type in the frame.

    Grouping by type would shuffle every fact row. Pivoting the standard types into columns lets
    map-side aggregation combine a frame's five rows into one before the shuffle.
    """
    other_type = F.expr(
        f"if({_IS_OTHER_TYPE_SQL}, vehicle_type_id, NULL) AS other_type"
    )
    conditions = {
        road_user.column: f"vehicle_type_id = {road_user.type_id}"
        for road_user in ROAD_USERS
    }
    count_aggs = [
        F.expr(f"max(if({condition}, vehicle_count, NULL)) AS {name}")
        for name, condition in {**conditions, "other_count": _IS_OTHER_TYPE_SQL}.items()
    ]
    return facts.groupBy(*key, other_type).agg(*count_aggs, *extra_aggs)


def sum_partial_counts() -> Column:
    """Return an aggregate expression that sums a frame's partial counts into its total."""
    return F.expr(f"sum({_PARTIAL_TOTAL_SQL})")


def compute_frame_totals(
    facts: DataFrame, key: tuple[str, ...] = FRAME_KEY
) -> DataFrame:
    """Return one row per frame with its vehicle count as `total`."""
    return (
        aggregate_partial_counts(facts, key=key)
        .groupBy(*key)
        .agg(sum_partial_counts().alias("total"))
    )


def compute_range_partitioned_totals(facts: DataFrame) -> DataFrame:
    """Compute frame totals, evenly range-partitioned by camera and time in the same shuffle."""
    partial_counts = assign_range_slices(
        aggregate_partial_counts(facts), "camera_id", *FRAME_ORDER
    )
    return partial_counts.groupBy(*FRAME_KEY, SLICE_COLUMN).agg(
        sum_partial_counts().alias("total")
    )


def compute_type_counts(facts: DataFrame) -> DataFrame:
    """Return the `vehicle_count` for each frame and each vehicle type present in it."""
    standard_types_sql = ", ".join(
        f"{road_user.type_id}L, {road_user.column}" for road_user in ROAD_USERS
    )
    stack_sql = (
        f"stack({len(ROAD_USERS) + 1}, {standard_types_sql}, other_type, other_count)"
    )
    unpivoted = aggregate_partial_counts(facts).selectExpr(
        *FRAME_KEY, f"{stack_sql} (vehicle_type_id, vehicle_count)"
    )
    return unpivoted.filter("vehicle_count IS NOT NULL")


def frame_counts_wide(facts: DataFrame) -> DataFrame:
    """Pivot to one row per frame with a column per vehicle type, null if that type has no row."""
    min_inference_time = F.min("inference_time_ms").alias("inference_time_ms")
    return (
        aggregate_partial_counts(facts, min_inference_time)
        .groupBy(*FRAME_KEY)
        .agg(
            *[F.max(name).alias(name) for name in COUNT_COLUMNS],
            F.coalesce(F.sum("other_count"), F.lit(0)).alias("other_count"),
            sum_partial_counts().alias("total_vehicles"),
            min_inference_time,
        )
    )


def aggregate_traffic_by(frames: DataFrame, **periods: Column) -> DataFrame:
    """Aggregate `frames`, `vehicles`, `high_frames` and per-frame means by camera and `periods`."""
    total = F.col("total")
    aggregated = frames.groupBy(
        "camera_id", *[period.alias(name) for name, period in periods.items()]
    ).agg(
        F.count("*").alias("frames"),
        F.sum(total).alias("vehicles"),
        F.count_if(is_high(total)).alias("high_frames"),
    )
    return aggregated.selectExpr(
        "*", "vehicles / frames AS avg_total", "high_frames / frames AS high_share"
    )


def aggregate_hourly_traffic(facts: DataFrame) -> DataFrame:
    """Aggregate traffic by camera and clock hour, giving at most 8,784 rows per camera per year."""
    return aggregate_traffic_by(
        compute_frame_totals(facts), hour_start=hour_start("captured_at")
    )
