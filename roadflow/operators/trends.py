"""Time-series traffic analysis.

All windows run over rows pre-aggregated by second, hour or day, so window size is bounded by the
time range rather than by the number of frames a camera sends.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    to_calendar_date,
    hours_interval,
    moment,
    seconds,
    seconds_between,
)
from roadflow.functions.traffic import congestion_level, day_part
from roadflow.operators.dimensions import get_current_cameras, join_camera_location
from roadflow.operators.frames import (
    FRAME_ORDER,
    compute_frame_totals,
    aggregate_hourly_traffic,
    aggregate_traffic_by,
)


def _aggregate_daily_traffic(facts: DataFrame) -> DataFrame:
    return aggregate_traffic_by(
        compute_frame_totals(facts), capture_date=to_calendar_date("captured_at")
    )


def _aggregate_per_second(frames: DataFrame) -> DataFrame:
    return frames.groupBy("camera_id", "captured_at").agg(
        F.count("*").alias("frames"), F.sum("total").alias("vehicles")
    )


def _explode_by_overlapping_date(df: DataFrame, duration_seconds: int) -> DataFrame:
    """Replicate each row for every date overlapping the `duration_seconds` after its capture time.

    This lets each date be processed independently. `clock` is the row's offset in seconds from the
    start of `on_date`, so it is negative for rows carried over from an earlier date.
    """
    captured_at = F.col("captured_at")
    dates = F.sequence(
        to_calendar_date(captured_at),
        to_calendar_date(captured_at + seconds(duration_seconds)),
    )
    midnight = F.col("on_date").cast("timestamp_ntz")
    exploded = df.withColumn("on_date", F.explode(dates))
    return exploded.withColumn("clock", seconds_between(midnight, captured_at))


def day_part_profile(facts: DataFrame) -> DataFrame:
    """Aggregate each camera's traffic and congestion by day part (peak, night or normal)."""
    by_day_part = aggregate_traffic_by(
        compute_frame_totals(facts), day_part=day_part(F.hour("captured_at"))
    )
    return by_day_part.select(
        "camera_id", "day_part", "frames", "avg_total", "high_share"
    )


def weekly_traffic_profile(facts: DataFrame) -> DataFrame:
    """Compute each camera's mean and exact median total by weekday (1 is Monday) and hour.

    Aggregation buffers hold one entry per distinct date and per distinct total, not one per frame.
    """
    time_slot_cols = (
        (F.weekday("captured_at") + 1).alias("week_day"),
        F.hour("captured_at").alias("hour_of_day"),
    )
    return (
        compute_frame_totals(facts)
        .groupBy("camera_id", *time_slot_cols)
        .agg(
            F.count("*").alias("frames"),
            F.size(F.collect_set(to_calendar_date("captured_at")))
            .cast("long")
            .alias("dates_seen"),
            F.avg("total").alias("avg_total"),
            F.median("total").alias("median_total"),
        )
    )


def daily_peak_hour(facts: DataFrame) -> DataFrame:
    """Find each camera's peak hour per day and the ratio of its mean total to the daily mean."""
    peak_sort_key = F.expr(
        "struct(-avg_total, hour(hour_start) AS hour, frames, avg_total)"
    )
    return (
        aggregate_hourly_traffic(facts)
        .groupBy("camera_id", to_calendar_date("hour_start").alias("capture_date"))
        .agg(
            F.min(peak_sort_key).alias("peak"),
            F.expr("sum(vehicles) / sum(frames) AS day_avg"),
        )
        .selectExpr(
            "camera_id",
            "capture_date",
            "peak.hour AS peak_hour",
            "peak.frames AS peak_frames",
            "peak.avg_total AS peak_avg",
            "day_avg",
            "try_divide(peak.avg_total, day_avg) AS peak_ratio",
        )
    )


def most_congested_cameras(
    facts: DataFrame, cameras: DataFrame, top_n: int = 10, min_frames: int = 3
) -> DataFrame:
    """Return the `top_n` registered cameras per day by share of highly congested frames."""
    metric_cols = ("frames", "high_frames", "high_share")
    rank_window = Window.partitionBy("capture_date").orderBy(
        F.desc("high_share"), F.desc("high_frames"), "camera_id"
    )
    return (
        join_camera_location(
            _aggregate_daily_traffic(facts).filter(F.col("frames") >= min_frames),
            cameras,
        )
        .withColumn("day_rank", F.row_number().over(rank_window))
        .filter(F.col("day_rank") <= top_n)
        .select("capture_date", "day_rank", "camera_id", "location", *metric_cols)
    )


def week_over_week_change(facts: DataFrame) -> DataFrame:
    """Compare each camera's daily mean total with the value seven days earlier."""
    date_window = Window.partitionBy("camera_id").orderBy(F.unix_date("capture_date"))
    return (
        _aggregate_daily_traffic(facts)
        .select("camera_id", "capture_date", "frames", "avg_total")
        .withColumn(
            "previous_avg", F.max("avg_total").over(date_window.rangeBetween(-7, -7))
        )
        .withColumn("week_ratio", F.try_divide("avg_total", "previous_avg"))
    )


def rolling_traffic_average(
    facts: DataFrame, window_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Compute the mean total over the trailing `window_seconds` (inclusive) at each capture time."""
    day_window = Window.partitionBy("camera_id", "on_date").orderBy("clock")

    def rolling_sum(column: str):
        # Two running sums cost the same for any window size; a sliding frame is re-summed per row.
        running_sum = F.sum(column).over(
            day_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        )
        expired_sum = F.sum(column).over(
            day_window.rangeBetween(Window.unboundedPreceding, -window_seconds - 1)
        )
        return running_sum - F.coalesce(expired_sum, F.lit(0))

    return (
        _explode_by_overlapping_date(
            _aggregate_per_second(compute_frame_totals(facts)), window_seconds
        )
        .withColumns(
            {
                "window_frames": rolling_sum("frames"),
                "window_total": rolling_sum("vehicles"),
            }
        )
        .filter("clock >= 0")
        .withColumn("rolling_avg", F.expr("window_total / window_frames"))
        .select("camera_id", "captured_at", "window_frames", "rolling_avg")
    )


def time_in_congestion(
    facts: DataFrame, max_hold_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Sum the seconds spent at each congestion level per camera and date.

    A level lasts until the next frame, capped at `max_hold_seconds`.
    """
    last_frame_per_second = (
        compute_frame_totals(facts)
        .groupBy("camera_id", "captured_at")
        .agg(F.max_by("total", "event_id").alias("total"))
    )
    offset = F.col("clock")
    next_offset = F.lead(offset).over(
        Window.partitionBy("camera_id", "on_date").orderBy(offset)
    )
    duration = F.least(
        next_offset, offset + max_hold_seconds, F.lit(DAY_SECONDS)
    ) - F.greatest(offset, F.lit(0))
    return (
        _explode_by_overlapping_date(last_frame_per_second, max_hold_seconds)
        .withColumn("held", duration)
        .filter("held > 0")
        .groupBy(
            "camera_id",
            "on_date",
            congestion_level(F.col("total")).alias("congestion_level"),
        )
        .agg(F.sum("held").alias("held_seconds"))
    )


def fill_hourly_gaps(facts: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return all 24 hours of each date on which a camera has frames, interpolating short gaps."""
    window = Window.partitionBy("camera_id").orderBy("at")
    point = F.struct("at", "avg_total")
    observed = (
        aggregate_hourly_traffic(facts)
        .withColumn("at", F.expr("unix_date(date(hour_start)) * 24 + hour(hour_start)"))
        .select(
            "camera_id",
            "hour_start",
            "frames",
            point.alias("own"),
            F.lag(point).over(window).alias("before"),
            F.lead(point).over(window).alias("after"),
            F.expr("at - hour(hour_start) AS midnight"),
        )
    )
    # Each observation generates the hours up to the next observation or the end of its date.
    # The first observation of a date also backfills to midnight.
    hour_range = F.expr(
        "sequence(if(before.at >= midnight, own.at, midnight), least(after.at - 1, midnight + 23))"
    )
    filled = observed.withColumn("at", F.explode(hour_range)).selectExpr(
        "*", "if(at < own.at, before, own) AS a", "if(at < own.at, own, after) AS b"
    )
    is_observed = F.expr("at = own.at")
    can_interpolate = F.expr("b.at - a.at") <= max_gap_hours
    interpolated = F.expr(
        "a.avg_total + (b.avg_total - a.avg_total) * (at - a.at) / (b.at - a.at)"
    )
    return filled.select(
        "camera_id",
        (F.col("hour_start") + hours_interval(F.expr("at - own.at"))).alias(
            "hour_start"
        ),
        F.when(is_observed, F.col("frames")).otherwise(0).alias("frames"),
        F.when(is_observed, F.col("own.avg_total"))
        .when(can_interpolate, interpolated)
        .alias("avg_total"),
        F.when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
        .alias("origin"),
    )


def camera_status_board(
    facts: DataFrame, cameras: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each registered camera's latest frame at or before `as_of`, or nulls if it has none."""
    latest_frames = (
        compute_frame_totals(facts.filter(F.col("captured_at") <= moment(as_of)))
        .groupBy("camera_id")
        .agg(F.max(F.struct(*FRAME_ORDER, "total")).alias("frame"))
    )
    return (
        get_current_cameras(cameras, "location")
        .join(latest_frames, "camera_id", "left")
        .select(
            "camera_id",
            "location",
            "frame.event_id",
            "frame.captured_at",
            F.col("frame.total").alias("total_vehicles"),
            congestion_level(F.col("frame.total")).alias("congestion_level"),
            seconds_between("frame.captured_at", moment(as_of)).alias("age_seconds"),
        )
    )


def traffic_by_location_as_of(facts: DataFrame, cameras: DataFrame) -> DataFrame:
    """Aggregate traffic by camera and its location as of each frame's capture time.

    The as-of join is a union and forward fill, which avoids comparing each frame with the camera's
    full history. Locations are first forward-filled within each day; remaining nulls then take the
    last known location from an earlier day.
    """
    location_changes = cameras.groupBy(
        "camera_id", F.col("created_at").alias("moved_at")
    ).agg(F.max_by("location", "load_seq").alias("location"))
    timeline = (
        _aggregate_per_second(compute_frame_totals(facts))
        .unionByName(location_changes, allowMissingColumns=True)
        .withColumn("at", F.coalesce("captured_at", "moved_at"))
        .withColumn("day", to_calendar_date("at"))
    )

    def forward_fill_location(window):
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.last("location", ignorenulls=True).over(cumulative_window)

    day_window = Window.partitionBy("camera_id", "day").orderBy(
        "at", F.isnull("moved_at")
    )
    daily_totals = (
        timeline.withColumn("location", forward_fill_location(day_window))
        .groupBy("camera_id", "day", "location")
        .agg(
            F.max("moved_at").alias("moved_at"),
            F.sum("frames").alias("frames"),
            F.sum("vehicles").alias("vehicles"),
            F.min("captured_at").alias("first"),
            F.max("captured_at").alias("last"),
        )
    )
    camera_window = Window.partitionBy("camera_id").orderBy(
        "day", F.asc_nulls_first("moved_at")
    )
    return (
        daily_totals.withColumn("location", forward_fill_location(camera_window))
        .filter("frames IS NOT NULL")
        .groupBy("camera_id", "location")
        .agg(
            F.sum("frames").alias("frames"),
            F.sum("vehicles").alias("total_vehicles"),
            F.min("first").alias("first_captured_at"),
            F.max("last").alias("last_captured_at"),
        )
    )
