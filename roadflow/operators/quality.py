"""Data quality checks for uploads, facts, cameras, referential integrity and duplicate loads."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.detectors.stand_in import JPEG_END, JPEG_START
from roadflow.domain import CONGESTION_LEVELS, COUNT_COLUMNS
from roadflow.functions.geo import (
    is_at_origin,
    clean_coordinate,
    has_coordinates_in_range,
)
from roadflow.functions.rules import broken_rules
from roadflow.functions.times import moment, parse_iso_time, seconds
from roadflow.functions.traffic import congestion_level
from roadflow.operators.dimensions import (
    get_camera_ids,
    camera_list,
    get_current_images,
    join_images,
)
from roadflow.operators.frames import (
    FRAME_KEY,
    PARTIAL_COUNT_COLUMNS,
    aggregate_partial_counts,
    sum_partial_counts,
)
from roadflow.operators.keys import aggregate_in_buckets, join_skewed_lookup
from roadflow.operators.uploads import file_size
from roadflow.sources.inputs import StarSchema
from roadflow.sources.scratch import materialize, union_sequentially

# No camera was running before this date, so an earlier capture time indicates a faulty clock.
EARLIEST_CAPTURE = datetime(2020, 1, 1)
# How far a camera's clock may run ahead of the server's.
CLOCK_TOLERANCE_SECONDS = 300

_BROADCAST_CAMERAS = 500_000


def has_jpeg_markers(image: Column) -> Column:
    """Check whether the bytes have the JPEG start and end markers."""
    return (F.substring(image, 1, 2) == JPEG_START) & (
        F.substring(image, -2, 2) == JPEG_END
    )


def check_uploads(requests: DataFrame, cameras: DataFrame) -> DataFrame:
    """Add a `broken_rules` array to each request, null if it is valid, without shuffling images.

    Unregistered cameras are identified from the ids alone and broadcast to the requests. If there
    are too many to broadcast at once, the requests are validated in multiple passes.
    """
    request_cameras = requests.select("camera_id").filter("camera_id != ''").distinct()
    unregistered_cameras = materialize(
        request_cameras.join(get_camera_ids(cameras), "camera_id", "left_anti"),
        "strangers",
    )
    num_passes = unregistered_cameras.count() // _BROADCAST_CAMERAS + 1
    clock_skew = parse_iso_time("capture_timestamp") - F.col("received_at")
    rules = {
        "no_image": file_size() == 0,
        "bad_image": (file_size() > 0) & ~has_jpeg_markers(F.col("image_data")),
        "no_camera": F.expr("coalesce(camera_id, '') = ''"),
        "unregistered_camera": F.col("is_stranger"),
        "bad_capture_time": (F.col("capture_timestamp") != "") & F.isnull(clock_skew),
        "future_capture": clock_skew > seconds(CLOCK_TOLERANCE_SECONDS),
    }

    def validate_bucket(bucket_id: int) -> DataFrame:
        in_bucket = F.pmod(F.xxhash64("camera_id"), F.lit(num_passes)) == bucket_id
        unregistered_flags = F.broadcast(
            unregistered_cameras.filter(in_bucket).withColumn(
                "is_stranger", F.lit(True)
            )
        )
        flagged = requests.filter(in_bucket).join(
            unregistered_flags, "camera_id", "left"
        )
        validated = flagged.select(
            *requests.columns, broken_rules(rules).alias("broken_rules")
        )
        return validated.withColumn(
            "broken_rules", F.expr("nullif(broken_rules, array())")
        )

    return union_sequentially(
        map(validate_bucket, range(num_passes)), "checked-uploads"
    )


def check_frames(
    facts: DataFrame, vehicle_types: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the frames that fail validation, with their `fact_rows` count and `broken_rules`."""
    known_types = vehicle_types.select(
        "vehicle_type_id", F.lit(True).alias("known")
    ).distinct()
    partial_counts = aggregate_partial_counts(
        join_skewed_lookup(facts, known_types, "vehicle_type_id", how="left"),
        F.count("*").alias("fact_rows"),
        F.min("vehicle_count").alias("lowest"),
        F.expr("bool_or(known IS NULL) AS unknown"),
        *[
            F.expr(f"bool_or(congestion_level = '{level}') {level}")
            for level in CONGESTION_LEVELS
        ],
    )
    frames = partial_counts.groupBy(*FRAME_KEY).agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.min("lowest").alias("lowest"),
        congestion_level(sum_partial_counts()).alias("due_level"),
        *[
            F.max(name).alias(name)
            for name in ("unknown", *COUNT_COLUMNS, *CONGESTION_LEVELS)
        ],
    )
    rules = {
        "negative_count": F.col("lowest") < 0,
        "bad_time": ~F.col("captured_at").between(
            moment(EARLIEST_CAPTURE), moment(run_time)
        ),
        "unknown_type": F.col("unknown"),
        "missing_type": F.expr(
            " OR ".join(f"{name} IS NULL" for name in COUNT_COLUMNS)
        ),
        "wrong_level": F.expr(
            " OR ".join(
                f"(due_level = '{level}' AND NOT {level})"
                for level in CONGESTION_LEVELS
            )
        ),
    }
    validated = frames.select(
        *FRAME_KEY, "fact_rows", broken_rules(rules).alias("broken_rules")
    )
    return validated.filter("size(broken_rules) > 0")


def validate_cameras(cameras: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each rule violation in the current camera records, with the affected event count."""
    current_cameras = camera_list(cameras)
    location_counts = current_cameras.groupBy("location").agg(
        F.count("*").alias("cameras_there")
    )
    is_blank = F.trim("location") == ""
    rules = {
        "missing_coordinates": F.isnull(clean_coordinate("latitude"))
        | F.isnull(clean_coordinate("longitude")),
        "out_of_range": ~has_coordinates_in_range(),
        "zero_coordinates": is_at_origin(),
        "blank_location": is_blank,
        "shared_location": ~is_blank & (F.col("cameras_there") > 1),
    }
    event_counts = facts.groupBy("camera_id").agg(
        F.count_distinct("event_id").alias("affected_events")
    )
    return (
        join_skewed_lookup(current_cameras, location_counts, "location")
        .select("camera_id", F.explode(broken_rules(rules)).alias("rule_name"))
        .join(event_counts, "camera_id", "left")
        .fillna(0, ["affected_events"])
    )


def star_integrity(star: StarSchema) -> DataFrame:
    """Return the keys that inner joins would drop: orphaned facts and unused dimension rows."""

    def check_dimension(
        dimension: DataFrame, key: str, orphan_issue: str, unused_issue: str | None
    ) -> DataFrame:
        # A union compares both sides in one shuffle, after a partial aggregate.
        combined = star.facts.select(key, "vehicle_count").unionByName(
            dimension.select(key, F.lit(True).alias("listed")), allowMissingColumns=True
        )
        key_stats = combined.groupBy(key).agg(
            F.max("listed").alias("listed"),
            F.count("vehicle_count").alias("fact_rows"),
            F.expr("coalesce(sum(vehicle_count), 0) AS total_vehicles"),
        )
        issue = F.when(F.isnull("listed"), orphan_issue).when(
            F.col("fact_rows") == 0, unused_issue
        )
        member_key = F.col(key).cast("string").alias("member_key")
        return key_stats.select(
            issue.alias("issue"), member_key, "fact_rows", "total_vehicles"
        )

    results = [
        check_dimension(
            star.cameras, "camera_id", "unregistered_camera", "idle_camera"
        ),
        check_dimension(star.vehicle_types, "vehicle_type_id", "unknown_type", None),
        check_dimension(
            star.images, "image_id", "missing_image", "image_without_facts"
        ),
    ]
    return reduce(DataFrame.unionByName, results).filter("issue IS NOT NULL")


def dedupe_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate facts by event and vehicle type, adding a `removed_rows` count.

    Keeps the row with the largest count, so zeros from a failed load never replace a measurement.
    """
    key = ("event_id", "vehicle_type_id")
    tiebreakers = (
        "captured_at",
        "inference_time_ms",
        "camera_id",
        "congestion_level",
        "image_id",
    )
    other_columns = [name for name in facts.columns if name not in (*key, *tiebreakers)]
    sort_key = F.struct(
        (-F.col("vehicle_count").cast("long")).alias("rank"),
        *tiebreakers,
        *other_columns,
    )
    aggs = F.min(sort_key).alias("best"), (F.count("*") - 1).alias("removed_rows")
    return (
        aggregate_in_buckets(facts, "event_id", lambda df: df.groupBy(*key).agg(*aggs))
        .select(*key, "best.*", "removed_rows")
        .select(*facts.columns, "removed_rows")
    )


def duplicate_load_impact(facts: DataFrame) -> DataFrame:
    """Measure how much duplicate loads inflate each camera's reported totals."""
    key = ("camera_id", "event_id")
    measurement_count_sql = " + ".join(
        f"count({name})" for name in PARTIAL_COUNT_COLUMNS
    )
    raw_aggs = F.count("*").alias("fact_rows"), F.sum("vehicle_count").alias("reported")
    event_stats = (
        aggregate_partial_counts(facts, *raw_aggs, key=key)
        .groupBy(*key)
        .agg(
            F.expr("sum(fact_rows) AS fact_rows"),
            F.expr(f"sum(fact_rows) - ({measurement_count_sql}) AS surplus_rows"),
            F.expr("sum(reported) AS reported"),
            sum_partial_counts().alias("clean"),
        )
    )
    return (
        event_stats.groupBy("camera_id")
        .agg(
            F.expr("sum(fact_rows) AS fact_rows"),
            F.expr("sum(surplus_rows) AS surplus_rows"),
            F.expr("count_if(surplus_rows > 0) AS repeated_events"),
            F.expr("sum(reported) AS reported_total"),
            F.expr("sum(clean) AS clean_total"),
        )
        .selectExpr(
            "*",
            "try_divide(reported_total - clean_total, clean_total) AS overcount_ratio",
        )
    )


def review_sample(
    facts: DataFrame,
    images: DataFrame,
    samples_per_stratum: int = 5,
    salt: str = "review:",
) -> DataFrame:
    """Return a deterministic, weighted image sample stratified by camera and congestion level.

    Spark also applies the rank limit before the shuffle, so each task shuffles only a few rows
    even for a large stratum.
    """
    stratum_key = ["camera_id", "congestion_level"]
    population = (
        facts.select(*stratum_key, "image_id")
        .distinct()
        .join(get_current_images(images), "image_id")
    )
    stratum_sizes = population.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_images")
    )
    sample_window = Window.partitionBy(*stratum_key).orderBy(
        F.sha2(F.concat(F.lit(salt), "image_id"), 256)
    )
    ranked = population.withColumn("place", F.row_number().over(sample_window))
    sample = ranked.filter(F.col("place") <= samples_per_stratum).join(
        stratum_sizes, stratum_key
    )
    weight = F.col("stratum_images") / F.least(
        "stratum_images", F.lit(samples_per_stratum)
    )
    return join_images(sample, images, "s3_uri").select(
        *stratum_key,
        "image_id",
        "s3_uri",
        "stratum_images",
        weight.alias("sample_weight"),
    )
