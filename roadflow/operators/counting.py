"""Measure or impute vehicle counts for a batch of frames and convert them to fact rows."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.detectors import DetectorFactory
from roadflow.domain import COUNT_COLUMNS, ROAD_USERS, TYPICAL_COUNT_RANGES, RoadUser
from roadflow.functions.traffic import (
    calibrate_count,
    congestion_level,
    day_part,
    count_detected_classes,
)
from roadflow.operators.detection import (
    detect_objects,
    fetch_failures,
    get_detector_load_error,
    with_congestion,
)
from roadflow.operators.frames import FRAME_KEY, compute_type_counts
from roadflow.operators.keys import join_skewed_lookup
from roadflow.operators.lake import (
    ADDRESS_COLUMNS,
    read_images,
    repartition_for_inference,
)

log = logging.getLogger(__name__)

# Takes work items and the lake; adds the counts, `count_source`, `failure` and `inference_time_ms`.
Counter = Callable[[DataFrame, DataFrame], DataFrame]
# Takes work items; adds the five counts without reading any images.
Imputer = Callable[[DataFrame], DataFrame]


def count_objects(objects: DataFrame, make_detector: DetectorFactory) -> DataFrame:
    """Compute the five counts per lake object, so that joins need not carry detection arrays."""
    detections = detect_objects(objects, make_detector)
    return detections.withColumns(count_detected_classes("class_ids")).drop("class_ids")


def zero_fill_failed_frames(frames: DataFrame) -> DataFrame:
    """Zero-fill frames with a `failure`. `count_source` distinguishes them from measured zeros."""
    count_source = F.expr("if(failure IS NULL, 'measured', 'failed')")
    filled = frames.fillna(0, [*COUNT_COLUMNS, "inference_time_ms"])
    return filled.withColumn("count_source", count_source)


def count_work_items(
    items: DataFrame,
    lake: DataFrame,
    make_detector: DetectorFactory,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add detector counts to each work item, scoring each distinct image only once."""
    counts = read_images(
        items,
        lake,
        lambda objects: count_objects(
            repartition_for_inference(objects, num_partitions), make_detector
        ),
    )
    failure = F.expr("if(inference_time_ms IS NULL, 'missing', failure)")
    scored = join_skewed_lookup(items, counts, *ADDRESS_COLUMNS, how="left")
    return zero_fill_failed_frames(scored.withColumn("failure", failure))


def impute_counts(
    items: DataFrame,
    profile: Mapping[str, Sequence[tuple[int, int]]] = TYPICAL_COUNT_RANGES,
) -> DataFrame:
    """Sample counts uniformly from the day part's typical range, deterministically per event."""

    def sample_count(index: int, road_user: RoadUser) -> Column:
        hash_expr = f"xxhash64(event_id, {road_user.type_id})"
        ranges = {part: type_ranges[index] for part, type_ranges in profile.items()}
        cases = " ".join(
            f"WHEN '{part}' THEN {low} + pmod({hash_expr}, {high - low + 1})"
            for part, (low, high) in ranges.items()
        )
        return F.expr(f"int(CASE day_part {cases} END)")

    with_day_part = items.withColumn("day_part", day_part(F.col("capture_hour")))
    return with_day_part.withColumns(
        {
            road_user.column: sample_count(i, road_user)
            for i, road_user in enumerate(ROAD_USERS)
        }
    )


def apply_calibration(frames: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply each camera's calibration rules to the five count columns."""
    rule = F.struct("factor_pct", "count_delta")
    camera_rules = rules.groupBy("camera_id").agg(
        F.struct(
            *[
                F.max(F.when(F.col("vehicle_type_name") == road_user.name, rule)).alias(
                    road_user.column
                )
                for road_user in ROAD_USERS
            ]
        ).alias("rules")
    )

    def calibrate_column(name: str) -> Column:
        type_rule = F.col("rules")[name]
        return calibrate_count(
            F.col(name), type_rule["factor_pct"], type_rule["count_delta"]
        ).cast("int")

    counts = {name: calibrate_column(name) for name in COUNT_COLUMNS}
    return (
        join_skewed_lookup(frames, camera_rules, "camera_id", how="left")
        .withColumns(counts)
        .drop("rules")
    )


def make_range_imputer(rules: DataFrame) -> Imputer:
    """Return an imputer that samples the day part's typical ranges, then calibrates per camera."""
    return lambda items: apply_calibration(impute_counts(items), rules)


def fallback_counts(items: DataFrame, lake: DataFrame, imputer: Imputer) -> DataFrame:
    """Add counts flagged as imputed. Frames whose image cannot be fetched still get zeros."""
    fetch_status = read_images(items, lake, fetch_failures).withColumn(
        "stored", F.lit(True)
    )
    frames = join_skewed_lookup(
        imputer(items), fetch_status, *ADDRESS_COLUMNS, how="left"
    )
    frames = frames.withColumn(
        "failure", F.expr("if(stored, failure, 'missing')")
    ).drop("stored")
    return frames.withColumns(
        {
            **{
                name: F.expr(f"if(failure IS NULL, {name}, 0)")
                for name in COUNT_COLUMNS
            },
            "count_source": F.expr("if(failure IS NULL, 'imputed', 'failed')"),
            "inference_time_ms": F.lit(0).cast("long"),
        }
    )


def make_counter_with_fallback(
    make_detector: DetectorFactory,
    imputer: Imputer | None = None,
    num_partitions: int | None = None,
) -> Counter:
    """Return a counter that runs the detector, or imputes a batch if it fails to load in a task.

    Imputation is opt-in: without `imputer`, a detector load error fails the job.
    """

    def count_batch(items: DataFrame, lake: DataFrame) -> DataFrame:
        if imputer and (
            error := get_detector_load_error(items.sparkSession, make_detector)
        ):
            log.warning(
                "the detector cannot be loaded (%s); counts will be imputed", error
            )
            return fallback_counts(items, lake, imputer)
        return count_work_items(items, lake, make_detector, num_partitions)

    return count_batch


def unpivot_counts(frames: DataFrame) -> DataFrame:
    """Unpivot each frame into five (`vehicle_type_id`, `vehicle_count`) rows, including zeros."""
    stack_args = ", ".join(
        f"{road_user.type_id}L, {road_user.column}" for road_user in ROAD_USERS
    )
    stack_expr = (
        f"stack({len(ROAD_USERS)}, {stack_args}) (vehicle_type_id, vehicle_count)"
    )
    return frames.selectExpr("*", stack_expr).drop(*COUNT_COLUMNS)


def fact_rows(frames: DataFrame) -> DataFrame:
    """Convert frames with counts to fact table rows."""
    return unpivot_counts(with_congestion(frames)).select(*schemas.STORED_FACTS.names)


def calibrate_counts(
    facts: DataFrame, rules: DataFrame, vehicle_types: DataFrame
) -> DataFrame:
    """Return each stored frame's raw total, calibrated total and calibrated congestion level."""
    rules_with_type_id = rules.join(vehicle_types.distinct(), "vehicle_type_name")
    calibrated = calibrate_count(
        F.col("vehicle_count"), F.col("factor_pct"), F.col("count_delta")
    )
    return (
        join_skewed_lookup(
            compute_type_counts(facts),
            rules_with_type_id,
            "camera_id",
            "vehicle_type_id",
            how="left",
        )
        .groupBy(*FRAME_KEY)
        .agg(
            F.sum("vehicle_count").alias("raw_total"),
            F.sum(calibrated).alias("calibrated_total"),
        )
        .withColumn("calibrated_level", congestion_level(F.col("calibrated_total")))
    )
