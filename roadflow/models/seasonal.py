"""Seasonal traffic models per camera and slot (hour of day, weekday or weekend).

A camera has few frames per slot, so its slot mean is noisy. The mean is shrunk towards the camera's
level for that hour across all days, adjusted by the network-wide weekend effect. Hours with no
observations use the camera's overall mean multiplied by the network-wide hour-of-day effect.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.domain import COUNT_COLUMNS, HIGH_CONGESTION_THRESHOLD, ROAD_USERS
from roadflow.functions.numbers import round_half_even
from roadflow.functions.times import hour_start, hours_interval, moment
from roadflow.functions.traffic import is_high
from roadflow.operators.counting import Imputer
from roadflow.operators.detection import to_scored_frames
from roadflow.operators.frames import (
    FRAME_KEY,
    aggregate_partial_counts,
    compute_frame_totals,
    aggregate_traffic_by,
)
from roadflow.operators.keys import join_skewed_lookup
from roadflow.sources.scratch import truncate_lineage

SLOT_COLUMNS = ["hour_of_day", "weekend"]

# Prior weights, expressed as pseudo-counts of frames.
SLOT_PRIOR = 5.0
HOUR_PRIOR = 0.1
NETWORK_PRIOR = 15.0
HIGH_SHARE_PRIOR = 10.0

# Expected totals are calibrated in bands of this width. The last band is open-ended.
BAND_WIDTH = 4
MAX_BAND = 25


def derive_slot_columns(timestamp_col: str) -> dict[str, Column]:
    """Derive the `SLOT_COLUMNS` expressions from a timestamp column."""
    return {
        "hour_of_day": F.hour(timestamp_col),
        "weekend": F.weekday(timestamp_col) >= 5,
    }


def _ratio_of_sums(numerator: str, denominator: str, *keys: str) -> Column:
    window = Window.partitionBy(*keys)
    return F.try_divide(
        F.sum(F.expr(numerator)).over(window), F.sum(F.expr(denominator)).over(window)
    )


def _baseline_mean(column: str, *series_keys: str) -> Column:
    """Return the model baseline: the camera's mean for the hour, or else its overall mean."""
    keys = ("camera_id", *series_keys)
    return F.coalesce(
        _ratio_of_sums(column, "frames", *keys, "hour_of_day"),
        _ratio_of_sums(column, "frames", *keys),
    )


def _fit_network_effects(observed: DataFrame, *series_keys: str) -> DataFrame:
    """Fit two network-wide factors per slot, each shrunk towards 1 where frames are sparse.

    `hour_effect` scales a camera's overall mean to its hourly mean, and `day_effect` scales that to
    its weekday or weekend mean. Rounding to six decimals keeps the summation order from affecting
    the model.
    """

    def estimate_effect(actual: str, baseline: str) -> Column:
        ratio = F.expr(
            f"coalesce(try_divide(sum({actual}), sum(frames * {baseline})), 1D)"
        )
        frame_count = F.sum("frames")
        return round_half_even(
            (ratio * frame_count + NETWORK_PRIOR) / (frame_count + NETWORK_PRIOR), 6
        )

    keys = ["camera_id", *series_keys]
    return (
        observed.filter("camera_id IS NOT NULL")
        .withColumn("camera_mean", _ratio_of_sums("counted", "frames", *keys))
        .withColumn(
            "hour_mean", _ratio_of_sums("counted", "frames", *keys, "hour_of_day")
        )
        .groupBy(*series_keys, *SLOT_COLUMNS)
        .agg(
            estimate_effect("frames * hour_mean", "camera_mean").alias("hour_effect"),
            estimate_effect("counted", "hour_mean").alias("day_effect"),
        )
    )


def fit_slots(observed: DataFrame, *series_keys: str) -> DataFrame:
    """Estimate the `expected` count per frame for all 48 slots of each camera and series.

    `observed` must have `frames` and `vehicles` for each observed slot. It is read three times.
    """
    keys = ["camera_id", *series_keys]
    clipped = observed.withColumn("counted", F.greatest("vehicles", F.lit(0)))
    all_slots = (
        observed.select(*keys)
        .distinct()
        .withColumn("hour_of_day", F.expr("explode(sequence(0, 23))"))
        .withColumn("weekend", F.expr("explode(array(false, true))"))
        .join(clipped, [*keys, *SLOT_COLUMNS], "left")
        .join(
            _fit_network_effects(clipped, *series_keys),
            [*series_keys, *SLOT_COLUMNS],
            "left",
        )
        .fillna({"frames": 0, "counted": 0, "hour_effect": 1.0, "day_effect": 1.0})
    )
    # Each hour has two slots (weekday and weekend), so each contributes half of the prior weight.
    half_prior = f"{HOUR_PRIOR / 2}D"
    hour_level = _ratio_of_sums(
        f"counted + {half_prior} * hour_prior",
        f"frames * day_effect + {half_prior}",
        *keys,
        "hour_of_day",
    )
    expected = f"(counted + {SLOT_PRIOR}D * hour_level * day_effect) / (frames + {SLOT_PRIOR}D)"
    return (
        all_slots.withColumn(
            "hour_prior",
            _ratio_of_sums("counted", "frames", *keys) * F.col("hour_effect"),
        )
        .withColumn("hour_level", hour_level)
        .selectExpr(*observed.columns, f"{expected} AS expected")
    )


def _fit_totals(facts: DataFrame, cutoff: datetime) -> DataFrame:
    training = compute_frame_totals(facts.filter(F.col("captured_at") < moment(cutoff)))
    return fit_slots(
        truncate_lineage(
            aggregate_traffic_by(training, **derive_slot_columns("captured_at"))
        )
    )


def forecast_hourly_traffic(
    facts: DataFrame, cutoff: datetime, horizon: int = 72
) -> DataFrame:
    """Forecast each camera's hourly `forecast_avg` from the cutoff on, training on earlier frames.

    `baseline_avg` is the unsmoothed mean for comparison, and `actual_avg` is the observed value,
    where available.
    """
    start = moment(cutoff)
    model = _fit_totals(facts, cutoff).withColumn(
        "baseline_avg", _baseline_mean("vehicles")
    )
    in_horizon = F.col("captured_at").between(
        start, start + hours_interval(F.lit(horizon))
    )
    actual = aggregate_traffic_by(
        compute_frame_totals(facts.filter(in_horizon)),
        hour_start=hour_start("captured_at"),
    )
    lead_hours = (
        F.pmod(F.col("hour_of_day") - cutoff.hour, F.lit(24)) + F.col("day") * 24
    )
    return (
        model.withColumn("day", F.expr(f"explode(sequence(0, {horizon // 24}))"))
        .filter(lead_hours < horizon)
        .withColumn("hour_start", hour_start(start) + hours_interval(lead_hours))
        .filter(F.col("weekend") == derive_slot_columns("hour_start")["weekend"])
        .join(
            actual.selectExpr("camera_id", "hour_start", "avg_total AS actual_avg"),
            ["camera_id", "hour_start"],
            "left",
        )
        .selectExpr(
            "camera_id",
            "hour_start",
            "actual_avg",
            "expected AS forecast_avg",
            "baseline_avg",
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of a forecast and of its baseline."""
    return forecast.selectExpr(
        "count(actual_avg) AS observations",
        "avg(abs(forecast_avg - actual_avg)) AS model_error",
        "avg(abs(baseline_avg - actual_avg)) AS baseline_error",
    )


def predict_congestion(facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability of high congestion for each frame from the cutoff on.

    Only earlier frames are used for training. Each slot's high-congestion rate is shrunk towards
    the network-wide rate for slots with a similar expected total.
    """
    band = F.least(F.floor(F.col("expected") / BAND_WIDTH), F.lit(MAX_BAND))
    slots = truncate_lineage(
        _fit_totals(facts, cutoff)
        .fillna(0, ["high_frames"])
        .withColumns(
            {"band": band, "baseline_probability": _baseline_mean("high_frames")}
        )
    )
    band_priors = slots.groupBy("band").agg(
        F.expr(
            f"(sum(high_frames) + int(avg(expected) >= {HIGH_CONGESTION_THRESHOLD})) / (sum(frames) + 1) AS usual"
        )
    )
    model = slots.join(F.broadcast(band_priors), "band").selectExpr(
        "camera_id",
        *SLOT_COLUMNS,
        f"(high_frames + {HIGH_SHARE_PRIOR}D * usual) / (frames + {HIGH_SHARE_PRIOR}D) AS chance",
        "baseline_probability",
    )
    holdout = compute_frame_totals(
        facts.filter(F.col("captured_at") >= moment(cutoff))
    ).withColumns(
        {**derive_slot_columns("captured_at"), "is_high": is_high(F.col("total"))}
    )
    return join_skewed_lookup(holdout, model, "camera_id", *SLOT_COLUMNS).selectExpr(
        *FRAME_KEY, "is_high", "chance AS high_probability", "baseline_probability"
    )


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Compute the Brier score of congestion predictions and of their baseline."""
    return predictions.selectExpr(
        "count(*) AS observations",
        "avg(pow(high_probability - int(is_high), 2)) AS model_error",
        "avg(pow(baseline_probability - int(is_high), 2)) AS baseline_error",
    )


def fit_fallback_counts(facts: DataFrame) -> DataFrame:
    """Fit the five `expected` counts per camera and slot. A null camera is the network default."""
    keys = ["camera_id", *SLOT_COLUMNS]
    agg_columns = [
        f"{func}_{name}" for name in COUNT_COLUMNS for func in ("count", "sum")
    ]
    per_camera = (
        aggregate_partial_counts(facts)
        .withColumns(derive_slot_columns("captured_at"))
        .groupBy(*keys)
        .agg(
            *[
                F.expr(f"{func}({c}) {func}_{c}")
                for c in COUNT_COLUMNS
                for func in ("count", "sum")
            ]
        )
    )
    stack_args = ", ".join(
        f"'{name}', count_{name}, sum_{name}" for name in COUNT_COLUMNS
    )
    observed = (
        per_camera.groupingSets([keys, SLOT_COLUMNS], *keys)
        .agg(*[F.sum(name).alias(name) for name in agg_columns])
        .selectExpr(
            *keys, f"stack({len(COUNT_COLUMNS)}, {stack_args}) (type, frames, vehicles)"
        )
        .filter("frames > 0")
    )
    count_fields = ", ".join(
        f"max(if(type = '{name}', expected, NULL)) {name}" for name in COUNT_COLUMNS
    )
    fitted = fit_slots(truncate_lineage(observed), "type")
    return fitted.groupBy(*keys).agg(F.expr(f"struct({count_fields}) AS expected"))


def _with_expected_counts(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the camera's five `expected` counts, falling back to the network default, then zero."""
    network_defaults = model.filter("camera_id IS NULL").selectExpr(
        *SLOT_COLUMNS, "expected AS usual"
    )
    count_fields = ", ".join(
        f"coalesce(expected.{c}, usual.{c}, 0D) AS {c}" for c in COUNT_COLUMNS
    )
    return (
        join_skewed_lookup(
            df.withColumns(derive_slot_columns("captured_at")),
            model,
            "camera_id",
            *SLOT_COLUMNS,
            how="left",
        )
        .join(F.broadcast(network_defaults), SLOT_COLUMNS, "left")
        .selectExpr(*df.columns, f"struct({count_fields}) AS expected")
    )


def make_model_imputer(model: DataFrame) -> Imputer:
    """Return an imputer that uses the model's rounded counts, for loads without a detector."""
    counts = {name: F.rint(f"expected.{name}").cast("int") for name in COUNT_COLUMNS}
    return lambda items: _with_expected_counts(items, model).withColumns(counts)


def estimate_counts(results: DataFrame, model: DataFrame) -> DataFrame:
    """Return the observed and fallback model counts per detector result and vehicle type."""
    stack_args = ", ".join(
        f"{road_user.type_id}L, if(failed, NULL, {road_user.column}), expected.{road_user.column}"
        for road_user in ROAD_USERS
    )
    return _with_expected_counts(to_scored_frames(results), model).selectExpr(
        "result_seq",
        f"stack({len(ROAD_USERS)}, {stack_args}) (vehicle_type_id, observed_count, estimated_count)",
    )
