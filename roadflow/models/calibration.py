"""Fit rules that calibrate a camera's stored counts against recounts by the current detector."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.domain import COUNT_COLUMNS
from roadflow.functions.traffic import calibrate_count
from roadflow.operators.counting import unpivot_counts
from roadflow.operators.keys import join_skewed_lookup, prefilter_by_keys

# Search grid for every camera and vehicle type, tried alongside its rounded least-squares fit.
_FACTORS_PCT = range(0, 201, 10)
_DELTAS = range(-2, 3)


def _squared_error(factor_pct: Column, delta: Column, data_type: str) -> Column:
    """Compute a rule's sum of squared errors from the recount aggregates per stored count `n`."""

    def add_error(acc: Column, stats: Column) -> Column:
        corrected = calibrate_count(stats.n, factor_pct, delta).cast(data_type)
        return (
            acc
            + corrected * (corrected * stats.cases - 2 * stats.recounts)
            + stats.squares
        )

    return F.aggregate("tallies", F.lit(0).cast(data_type), add_error)


def _score_candidate_rule(rule: Column) -> Column:
    """Wrap a rule in a struct that sorts by error, then by distance from the identity rule."""
    change = F.abs(rule.factor_pct - 100) + 10 * F.abs(rule.count_delta.cast("long"))
    error = _squared_error(rule.factor_pct, rule.count_delta, "double")
    return F.struct(error.alias("error"), change.alias("change"), rule.alias("rule"))


def fit_calibration_rules(facts: DataFrame, recounts: DataFrame) -> DataFrame:
    """Return the best rule per camera and vehicle type, with the squared error before and after.

    `recounts` is a materialized table of `image_id` and the five count columns. Observations are
    pre-aggregated by stored count, so the search cost does not grow with the observation count.
    """
    group_keys = ("camera_id", "vehicle_type_id")
    stored_df = prefilter_by_keys(facts, recounts, ["image_id"], recounts.count())
    stored_df = stored_df.groupBy("event_id", "image_id", *group_keys).agg(
        F.max("vehicle_count").alias("n")
    )
    unpivoted_df = unpivot_counts(recounts.select("image_id", *COUNT_COLUMNS))
    stats_df = (
        join_skewed_lookup(stored_df, unpivoted_df, "image_id", "vehicle_type_id")
        .groupBy(*group_keys, "n")
        .agg(
            F.count("*").alias("cases"),
            F.expr("sum(vehicle_count) AS recounts"),
            F.expr("sum(bigint(vehicle_count) * vehicle_count) AS squares"),
        )
    )
    slope = """greatest(0, try_divide(
        sum(cases) * sum(double(n) * recounts) - sum(double(n) * cases) * sum(recounts),
        sum(cases) * sum(double(n) * n * cases) - pow(sum(double(n) * cases), 2)))"""
    intercept = f"(sum(recounts) - {slope} * sum(double(n) * cases)) / sum(cases)"

    def build_rule_sql(factor_pct: object, delta: object) -> str:
        return f"named_struct('factor_pct', {factor_pct}, 'count_delta', {delta})"

    ols_rule = build_rule_sql(
        *[f"nvl(try_cast(round({x}) AS int), 0)" for x in (f"100 * {slope}", intercept)]
    )
    candidates = F.expr(
        f"array(line, {', '.join(build_rule_sql(*pair) for pair in product(_FACTORS_PCT, _DELTAS))})"
    )
    fitted_df = stats_df.groupBy(*group_keys).agg(
        F.sum("cases").alias("observations"),
        F.expr("sum(n * (n * cases - 2 * recounts) + squares) AS raw_error"),
        F.collect_list(F.struct("n", "cases", "recounts", "squares")).alias("tallies"),
        F.expr(ols_rule).alias("line"),
    )
    best_df = fitted_df.select(
        "*",
        F.inline(
            F.array(F.array_min(F.transform(candidates, _score_candidate_rule)).rule)
        ),
    )
    fitted_error = _squared_error(F.col("factor_pct"), F.col("count_delta"), "long")
    return best_df.withColumn("fitted_error", fitted_error).select(
        *group_keys,
        "observations",
        "factor_pct",
        "count_delta",
        "raw_error",
        "fitted_error",
    )
