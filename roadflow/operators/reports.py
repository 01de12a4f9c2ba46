"""Report queries for the dashboard and the CLI.

Facts are not deduplicated, so rows from repeated loads are counted. Unregistered cameras are
excluded from reports that show a location and included in those that do not.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.names import frame_label
from roadflow.functions.numbers import format_percent, round_half_even
from roadflow.functions.times import format_timestamp
from roadflow.operators.dimensions import (
    get_camera_ids,
    get_current_images,
    join_images,
    star_join,
    join_camera_location,
    join_vehicle_type,
)
from roadflow.sources.inputs import StarSchema


def filter_camera(df: DataFrame, camera_id: str | None) -> DataFrame:
    """Filter rows by `camera_id`, or return all rows if it is None."""
    return df if camera_id is None else df.filter(F.col("camera_id") == camera_id)


def camera_count(cameras: DataFrame) -> DataFrame:
    """Count registered cameras, including those without frames."""
    return cameras.agg(F.count_distinct("camera_id").alias("total_cameras"))


def total_images(images: DataFrame) -> DataFrame:
    """Count distinct catalogued images."""
    return images.agg(F.count_distinct("image_id").alias("total_images"))


def total_vehicles() -> Column:
    """Return an aggregate expression for the total vehicle count; 0 for empty input."""
    return F.coalesce(F.sum("vehicle_count"), F.lit(0)).alias("total_vehicles")


def avg_inference() -> Column:
    """Return an aggregate for mean inference time, rounded to one decimal; null for empty input."""
    return round_half_even(F.avg("inference_time_ms"), 1).alias("avg_inference")


def kpis(facts: DataFrame, images: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return the dashboard's four KPIs as a single row."""
    traffic_kpis = facts.agg(total_vehicles(), avg_inference())
    kpi_dfs = [camera_count(cameras), total_images(images), traffic_kpis]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), kpi_dfs
    )
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns])


def _aggregate_by_camera_and_type(facts: DataFrame) -> DataFrame:
    return facts.groupBy("camera_id", "vehicle_type_id").agg(
        F.sum("vehicle_count").alias("vehicles"), F.count("*").alias("fact_rows")
    )


def traffic_summary(
    facts: DataFrame, cameras: DataFrame, vehicle_types: DataFrame
) -> DataFrame:
    """Compute the total and mean vehicle count per camera and vehicle type."""
    return (
        star_join(_aggregate_by_camera_and_type(facts), cameras, vehicle_types)
        .groupBy("camera_id", "location", "vehicle_type_name")
        .agg(
            F.sum("vehicles").alias("total_count"),
            F.expr("sum(vehicles) / sum(fact_rows)").alias("avg_count"),
        )
    )


def vehicle_summary(
    facts: DataFrame, cameras: DataFrame, vehicle_types: DataFrame
) -> DataFrame:
    """Sort each camera's vehicle types by total count, with per-frame means to two decimals."""
    return (
        traffic_summary(facts, cameras, vehicle_types)
        .withColumn("avg_count_per_frame", round_half_even(F.col("avg_count"), 2))
        .drop("avg_count")
        .orderBy("camera_id", F.desc("total_count"), "vehicle_type_name")
    )


def vehicle_mix(
    facts: DataFrame,
    cameras: DataFrame,
    vehicle_types: DataFrame,
    camera_id: str | None = None,
) -> DataFrame:
    """Sum vehicle counts by type for registered cameras, optionally filtered by `camera_id`."""
    counts = _aggregate_by_camera_and_type(filter_camera(facts, camera_id))
    registered_counts = counts.join(get_camera_ids(cameras), "camera_id", "left_semi")
    with_type_names = join_vehicle_type(registered_counts, vehicle_types)
    return with_type_names.groupBy("vehicle_type_name").agg(
        F.sum("vehicles").alias("total_count")
    )


def congestion_frames(facts: DataFrame) -> DataFrame:
    """Count distinct events per camera and stored congestion level."""
    return facts.groupBy("camera_id", "congestion_level").agg(
        F.count_distinct("event_id").alias("frame_count")
    )


def congestion_distribution(facts: DataFrame) -> DataFrame:
    """Compute each congestion level's share of a camera's frames as a formatted percentage."""
    frame_count = F.col("total_frames")
    return (
        congestion_frames(facts)
        .withColumnRenamed("frame_count", "total_frames")
        .withColumn(
            "percentage",
            format_percent(
                frame_count, F.sum(frame_count).over(Window.partitionBy("camera_id"))
            ),
        )
        .orderBy("camera_id", frame_count.desc(), "congestion_level")
    )


def congestion_mix(facts: DataFrame, camera_id: str | None = None) -> DataFrame:
    """Compute the share of frames at each congestion level, optionally filtered by `camera_id`."""
    level_counts = (
        filter_camera(facts, camera_id)
        .groupBy("congestion_level")
        .agg(F.count_distinct("camera_id", "event_id").alias("frame_count"))
    )
    total_frames = level_counts.agg(F.sum("frame_count")).scalar()
    return level_counts.withColumn("frame_share", F.col("frame_count") / total_frames)


def traffic_time_series(facts: DataFrame, cameras: DataFrame) -> DataFrame:
    """Compute total vehicles and mean inference time per camera and second, oldest first."""
    per_second = facts.groupBy("captured_at", "camera_id").agg(
        total_vehicles(), F.avg("inference_time_ms").alias("avg_inference")
    )
    return (
        join_camera_location(per_second, cameras)
        .select(
            "captured_at", "camera_id", "location", "total_vehicles", "avg_inference"
        )
        .orderBy("captured_at", "camera_id")
    )


def image_catalog(facts: DataFrame, images: DataFrame, cameras: DataFrame) -> DataFrame:
    """List processed images with camera, congestion level, total and label, newest first."""
    image_cols = ("filename", "s3_uri", "file_size_bytes", "uploaded_at")
    totals = facts.groupBy("image_id", "camera_id", "congestion_level").agg(
        total_vehicles()
    )
    return (
        join_images(join_camera_location(totals, cameras), images, *image_cols)
        .select(
            "image_id",
            *image_cols,
            "camera_id",
            "location",
            "congestion_level",
            "total_vehicles"
        )
        .orderBy(F.desc("uploaded_at"), "image_id", "camera_id", "congestion_level")
        .withColumn("frame_label", frame_label())
    )


def latest_images(images: DataFrame, limit: int = 5) -> DataFrame:
    """Return the `limit` most recently uploaded images."""
    current_images = get_current_images(
        images, "filename", "file_size_bytes", "uploaded_at"
    )
    return current_images.orderBy(F.desc("uploaded_at"), "image_id").limit(limit)


def latest_flow(
    facts: DataFrame,
    vehicle_types: DataFrame,
    limit: int = 10,
    tie_break: tuple[str, ...] = ("event_id", "vehicle_type_id"),
) -> DataFrame:
    """Return the latest fact rows with type names, sorted by time, camera, then `tie_break`."""
    measures = ("vehicle_count", "congestion_level", "inference_time_ms")
    return (
        join_vehicle_type(facts, vehicle_types)
        .orderBy(F.desc("captured_at"), "camera_id", *tie_break, *measures)
        .limit(limit)
        .select("captured_at", "camera_id", "vehicle_type_name", *measures)
    )


def camera_dashboard(star: StarSchema, camera_id: str | None = None) -> DataFrame:
    """Return dashboard panels as (`panel`, `item`, `amount`) rows, for one camera or all.

    The camera filter is pushed down to the fact table scan. It does not apply to the KPI panel.
    """
    facts = filter_camera(star.facts, camera_id)
    cameras = filter_camera(star.cameras, camera_id)

    def build_panel(
        name: str, df: DataFrame, item_col: Column | str, amount_col: str
    ) -> DataFrame:
        return df.select(F.lit(name), item_col, amount_col).toDF(
            "panel", "item", "amount"
        )

    def sum_registered_vehicles_by(column: str) -> DataFrame:
        per_camera = facts.groupBy("camera_id", column).agg(total_vehicles())
        registered_counts = per_camera.join(
            get_camera_ids(cameras), "camera_id", "left_semi"
        )
        return registered_counts.groupBy(column).agg(
            F.sum("total_vehicles").alias("vehicles")
        )

    type_totals = vehicle_mix(facts, cameras, star.vehicle_types)
    time_series = sum_registered_vehicles_by("captured_at")
    image_totals = join_images(sum_registered_vehicles_by("image_id"), star.images)
    panels = [
        build_panel("vehicle_mix", type_totals, "vehicle_type_name", "total_count"),
        build_panel(
            "congestion_mix", congestion_mix(facts), "congestion_level", "frame_count"
        ),
        build_panel(
            "time_series", time_series, format_timestamp("captured_at"), "vehicles"
        ),
        build_panel("images", image_totals, "image_id", "vehicles"),
        build_panel(
            "kpis",
            star.facts.agg(total_vehicles()),
            F.lit("total_vehicles"),
            "total_vehicles",
        ),
    ]
    return reduce(DataFrame.unionByName, panels)
