"""Linear regression of inference time on image size and vehicle count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.dimensions import get_current_images
from roadflow.operators.frames import aggregate_partial_counts, sum_partial_counts
from roadflow.operators.keys import join_skewed_lookup

# Size and total are treated as collinear if their squared correlation is this close to one.
COLLINEARITY_TOLERANCE = 1e-12


def inference_cost_model(facts: DataFrame, images: DataFrame) -> DataFrame:
    """Fit `time = base_ms + ms_per_byte * size + ms_per_vehicle * total` by least squares.

    With two predictors there is a closed-form solution in the central moments, so the fit needs
    only one aggregation. The coefficients are null if size and total are collinear or constant.
    """
    key = ("event_id", "image_id")
    min_time = F.min("inference_time_ms").alias("inference_time_ms")
    total = sum_partial_counts().alias("total")
    timings = (
        aggregate_partial_counts(facts, min_time, key=key)
        .groupBy(*key)
        .agg(min_time, total)
    )
    observations = join_skewed_lookup(
        timings, get_current_images(images, "file_size_bytes"), "image_id"
    ).selectExpr("file_size_bytes AS s", "total AS v", "inference_time_ms AS t")
    moments = observations.selectExpr(
        "count(*) AS observations",
        *[f"avg({a}) AS {a}" for a in "svt"],
        *[
            f"covar_pop({a}, {b}) AS {a}{b}"
            for a, b in ("ss", "sv", "vv", "st", "vt", "tt")
        ],
    )
    determinant = f"if(ss * vv - sv * sv > {COLLINEARITY_TOLERANCE}D * ss * vv, ss * vv - sv * sv, NULL)"
    slopes = moments.selectExpr(
        "*",
        f"(st * vv - vt * sv) / {determinant} AS ms_per_byte",
        f"(vt * ss - st * sv) / {determinant} AS ms_per_vehicle",
    )
    return slopes.selectExpr(
        "observations",
        "t - ms_per_byte * s - ms_per_vehicle * v AS base_ms",
        "ms_per_byte",
        "ms_per_vehicle",
        "sqrt(abs(tt - ms_per_byte * st - ms_per_vehicle * vt)) AS rmse_ms",
    )
