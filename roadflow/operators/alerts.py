"""Camera health and congestion alerts computed from historical data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.numbers import floor_div
from roadflow.functions.times import HOUR_SECONDS, epoch_seconds, seconds_between
from roadflow.functions.traffic import is_high
from roadflow.operators.dimensions import get_camera_ids, get_current_images
from roadflow.operators.frames import FRAME_KEY, compute_frame_totals
from roadflow.operators.keys import join_skewed_lookup
from roadflow.operators.ranks import (
    build_histogram,
    nearest_rank_percentiles,
    with_median,
)
from roadflow.operators.runs import MAX_FRAME_GAP_SECONDS, find_runs

# This many consecutive zero-count frames suggest a faulty camera or detector.
STUCK_ZERO_FRAMES = 5


def stuck_zero_alerts(
    facts: DataFrame, min_frames: int = STUCK_ZERO_FRAMES
) -> DataFrame:
    """Find runs of consecutive frames in which a camera detected no road users."""
    return find_runs(facts, F.col("total") == 0, min_frames).drop(
        "peak_total", "avg_total"
    )


def high_congestion_alerts(
    facts: DataFrame, min_frames: int = 2, max_gap: int = MAX_FRAME_GAP_SECONDS
) -> DataFrame:
    """Find episodes of sustained high congestion, with their start, end and peak."""
    return find_runs(facts, is_high(F.col("total")), min_frames, max_gap).drop(
        "ongoing"
    )


def silent_camera_alerts(
    facts: DataFrame,
    images: DataFrame,
    cameras: DataFrame,
    max_silence: int = 3 * HOUR_SECONDS,
) -> DataFrame:
    """Find upload gaps for registered cameras, as of the latest upload across all cameras."""
    # The join below implies this filter, but adding it lets both uses of `uploads` share a shuffle.
    uploads = get_current_images(images.filter("image_id IS NOT NULL"), "uploaded_at")
    latest_upload = uploads.agg(F.max("uploaded_at")).scalar()
    # A reportable gap cannot fit within one period, so only its first and last uploads are needed.
    period = floor_div(epoch_seconds("uploaded_at"), max_silence)
    periods = (
        facts.select("camera_id", "image_id")
        .distinct()
        .join(uploads, "image_id")
        .groupBy("camera_id", period.alias("period"))
        .agg(
            F.min("uploaded_at").alias("first"),
            F.max("uploaded_at").alias("last_heard_at"),
        )
    )
    next_upload = F.lead("first").over(
        Window.partitionBy("camera_id").orderBy("period")
    )
    kind = (
        F.when(F.isnull("last_heard_at"), "never")
        .when(F.isnull("next_heard_at"), "ongoing")
        .otherwise("ended")
    )
    gap_seconds = seconds_between(
        "last_heard_at", F.coalesce("next_heard_at", latest_upload)
    )
    return (
        get_camera_ids(cameras)
        .join(periods.withColumn("next_heard_at", next_upload), "camera_id", "left")
        .withColumns({"kind": kind, "silent_seconds": gap_seconds})
        .filter(f"kind = 'never' OR silent_seconds > {max_silence:d}")
        .select("camera_id", "kind", "last_heard_at", "next_heard_at", "silent_seconds")
    )


def traffic_anomalies(
    facts: DataFrame, min_frames: int = 5, max_score: float = 5.0
) -> DataFrame:
    """Find outlier frames per camera and hour of day using the median absolute deviation (MAD).

    The median and MAD are exact, and are computed from a histogram of totals rather than from
    individual frames.
    """
    keys = ["camera_id", "hour_of_day"]
    frames = compute_frame_totals(facts).withColumn(
        "hour_of_day", F.hour("captured_at")
    )
    histogram = with_median(
        build_histogram(frames, keys, "total"), keys, "total", "median_total"
    )
    deviations = histogram.selectExpr("*", "abs(total - median_total) AS deviation")
    outlier_totals = (
        with_median(deviations, keys, "deviation", "mad")
        .withColumn("frames", F.sum("weight").over(Window.partitionBy(*keys)))
        .withColumn("score", F.expr("(total - median_total) / greatest(mad, 1D)"))
        .filter((F.col("frames") >= min_frames) & (F.abs("score") > max_score))
    )
    return join_skewed_lookup(frames, outlier_totals, *keys, "total").selectExpr(
        *FRAME_KEY, "total AS total_vehicles", "median_total", "mad", "score"
    )


def compute_frame_lags(facts: DataFrame, images: DataFrame) -> DataFrame:
    """Compute the capture-to-upload lag in seconds for each image in the image dimension.

    The lag can be negative if the camera's clock is ahead.
    """
    captures = facts.select("camera_id", "image_id", "captured_at").distinct()
    uploads = join_skewed_lookup(
        captures, get_current_images(images, "uploaded_at"), "image_id"
    )
    return uploads.withColumn(
        "lag_seconds", seconds_between("captured_at", "uploaded_at")
    )


def late_frames(
    facts: DataFrame, images: DataFrame, late_after: int = HOUR_SECONDS
) -> DataFrame:
    """Return late-arriving frames. They are stored by capture time, so they alter past results."""
    return compute_frame_lags(facts, images).filter(F.col("lag_seconds") > late_after)


def upload_lag(
    facts: DataFrame, images: DataFrame, late_after: int = HOUR_SECONDS
) -> DataFrame:
    """Summarise upload lag per camera, with exact percentiles."""
    lag_histogram = build_histogram(
        compute_frame_lags(facts, images), ["camera_id"], "lag_seconds"
    )
    counts = lag_histogram.groupBy("camera_id").agg(
        F.expr("sum(weight) AS frames"),
        F.expr("sum(if(lag_seconds < 0, weight, 0)) AS early_frames"),
        F.expr(f"sum(if(lag_seconds > {late_after:d}, weight, 0)) AS late_frames"),
    )
    percents = {"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    percentiles = nearest_rank_percentiles(
        lag_histogram, "camera_id", "lag_seconds", percents
    )
    return counts.join(percentiles.drop("size"), "camera_id")
