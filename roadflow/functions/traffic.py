"""Expressions for road user counts, frame totals, congestion levels and day parts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.domain import (
    COUNT_COLUMNS,
    HIGH,
    HIGH_CONGESTION_THRESHOLD,
    LOW,
    MEDIUM,
    MEDIUM_CONGESTION_THRESHOLD,
    NIGHT_HOURS,
    PEAK_HOURS,
    ROAD_USERS,
)
from roadflow.functions.numbers import floor_div


def count_detected_classes(class_ids: str) -> dict[str, Column]:
    """Build the five count columns from an array of detected class ids, ignoring other classes.

    A null array yields zeros. Counting with `array_remove` supports code generation, unlike
    `filter` with a lambda.
    """

    def count_class(class_id: int) -> Column:
        other_classes = f"array_remove({class_ids}, {class_id})"
        return F.expr(
            f"coalesce(array_size({class_ids}) - array_size({other_classes}), 0)"
        )

    return {user.column: count_class(user.class_id) for user in ROAD_USERS}


def frame_total() -> Column:
    """Sum the five count columns, including pedestrians."""
    return F.expr(" + ".join(COUNT_COLUMNS))


def is_high(total: Column) -> Column:
    """Check whether a frame total, or a mean of totals, meets the high congestion threshold."""
    return total >= HIGH_CONGESTION_THRESHOLD


def congestion_level(total: Column) -> Column:
    """Classify a frame total as `Low`, `Medium` or `High`; null if the total is null."""
    return (
        F.when(is_high(total), HIGH)
        .when(total >= MEDIUM_CONGESTION_THRESHOLD, MEDIUM)
        .when(total.isNotNull(), LOW)
    )


def day_part(hour: Column) -> Column:
    """Classify an hour of the day as `peak`, `night` or `normal`."""
    return (
        F.when(hour.isin(*PEAK_HOURS), "peak")
        .when(hour.isin(*NIGHT_HOURS), "night")
        .otherwise("normal")
    )


def calibrate_count(count: Column, factor_pct: Column, delta: Column) -> Column:
    """Return `max(0, floor(count * factor_pct / 100) + delta)`, or `count` if `factor_pct` is null."""
    calibrated = F.greatest(
        F.lit(0), floor_div(count.cast("long") * factor_pct, 100) + delta
    )
    return F.when(factor_pct.isNull(), count).otherwise(calibrated)
