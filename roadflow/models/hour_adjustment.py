"""Adjust camera traffic volumes for uneven coverage of the hours of the day.

The model is `total = level(camera) * factor(hour)`, fitted by Poisson maximum likelihood so that it
reproduces the marginal totals of every camera and every hour. Given the factors, each level has a
closed form, which leaves 24 unknowns for any number of cameras. Newton's method solves for them in
a few passes, even when cameras barely overlap in time and iterative proportional fitting would
converge slowly.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.frames import compute_frame_totals, aggregate_traffic_by
from roadflow.sources.scratch import truncate_lineage

HOURS_PER_DAY = 24
# Maximum change to any log factor in a single iteration.
MAX_STEP = 3.0


class _LikelihoodEvaluation(NamedTuple):
    likelihood: float
    gradient: np.ndarray
    curvature: np.ndarray


def _sum_arrays(df: DataFrame, column: str, length: int) -> np.ndarray:
    sums = dict(df.select(F.posexplode(column)).groupBy("pos").sum("col").collect())
    return np.array([sums.get(position, 0) for position in range(length)], float)


def _evaluate_likelihood(
    cameras: DataFrame, hour_totals: np.ndarray, factors: np.ndarray
) -> _LikelihoodEvaluation:
    """Compute the log-likelihood and its derivatives with respect to log factors in one pass."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = batch["vehicles"].to_numpy().astype(float)
            weights = (
                batch["hour_frames"].flatten().to_numpy().reshape(-1, HOURS_PER_DAY)
                * factors
            )
            exposure = weights.sum(axis=1)
            shares = weights / exposure[:, None]
            parts = [
                [totals @ np.log(exposure)],
                totals @ shares,
                (shares.T * totals) @ shares,
            ]
            yield pa.record_batch({"sums": [np.concatenate(parts, axis=None)]})

    nonzero_df = cameras.filter("vehicles > 0").select("vehicles", "hour_frames")
    partials_df = nonzero_df.mapInArrow(compute_partial_sums, "sums array<double>")
    sums = _sum_arrays(
        partials_df, "sums", 1 + HOURS_PER_DAY + HOURS_PER_DAY * HOURS_PER_DAY
    )
    log_exposure_sum, fitted_totals, outer_products = np.split(
        sums, [1, 1 + HOURS_PER_DAY]
    )
    has_traffic = hour_totals > 0
    return _LikelihoodEvaluation(
        hour_totals[has_traffic] @ np.log(factors[has_traffic]) - log_exposure_sum[0],
        hour_totals - fitted_totals,
        np.diag(fitted_totals) - outer_products.reshape(HOURS_PER_DAY, HOURS_PER_DAY),
    )


def _fit_hour_factors(
    cameras: DataFrame, tolerance: float, max_passes: int
) -> np.ndarray:
    hourly_df = cameras.select(F.concat("hour_frames", "hour_vehicles").alias("both"))
    hour_frames, hour_totals = np.split(
        _sum_arrays(hourly_df, "both", 2 * HOURS_PER_DAY), 2
    )
    if not hour_totals.any():
        return np.ones(HOURS_PER_DAY)
    factors = hour_totals / np.maximum(hour_frames, 1)
    scale = 1 / np.sqrt(np.maximum(hour_totals, 1))
    fit = _evaluate_likelihood(cameras, hour_totals, factors)
    damping = 1.0
    for _ in range(max_passes):
        if (np.abs(fit.gradient) <= tolerance * hour_totals).all():
            return factors / factors[hour_frames > 0].mean()
        # Factors are only identified up to scale, so the Hessian is singular: use a pseudo-inverse.
        inverse = np.linalg.pinv(
            fit.curvature * np.outer(scale, scale), 1e-13, hermitian=True
        )
        step = scale * (inverse @ (scale * fit.gradient))
        trial_factors = factors * np.exp(
            step * damping / max(1.0, np.abs(step).max() / MAX_STEP)
        )
        trial_fit = _evaluate_likelihood(cameras, hour_totals, trial_factors)
        if trial_fit.likelihood >= fit.likelihood - 1e-12 * abs(fit.likelihood):
            factors = trial_factors
            fit = trial_fit
            damping = 1.0
        else:
            damping /= 2
    raise RuntimeError(f"the hour factors had not settled after {max_passes} passes")


def hour_adjusted_volume(
    facts: DataFrame, tolerance: float = 1e-11, max_passes: int = 1000
) -> DataFrame:
    """Return each camera's mean total, both raw and adjusted to equal coverage of all hours.

    Raises `RuntimeError` if the fit does not converge to `tolerance` within `max_passes`.
    """
    frames = compute_frame_totals(facts).withColumn(
        "total", F.greatest("total", F.lit(0))
    )

    def sum_by_hour(column: str):
        sums = ", ".join(
            f"sum(if(hour = {hour}, {column}, 0))" for hour in range(HOURS_PER_DAY)
        )
        return F.expr(f"array({sums}) AS hour_{column}")

    cameras = truncate_lineage(
        aggregate_traffic_by(frames, hour=F.hour("captured_at"))
        .groupBy("camera_id")
        .agg(
            F.sum("frames").alias("frames"),
            F.sum("vehicles").alias("vehicles"),
            sum_by_hour("frames"),
            sum_by_hour("vehicles"),
        )
    )
    factors = _fit_hour_factors(cameras, tolerance, max_passes).tolist()
    exposure = " + ".join(
        f"hour_frames[{hour}] * {factor!r}D" for hour, factor in enumerate(factors)
    )
    return cameras.selectExpr(
        "camera_id",
        "frames",
        "vehicles / frames AS raw_avg",
        f"if(vehicles = 0, 0D, vehicles / ({exposure})) AS adjusted_avg",
    )
