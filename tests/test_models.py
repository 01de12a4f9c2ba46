"""Test the models against brute-force references, and against baselines on held-out frames."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from roadflow import schemas
from roadflow.jobs import training
from roadflow.models import clustering, hour_adjustment, inference_cost, seasonal
from roadflow.operators.frames import FRAME_KEY
from roadflow.plans import models
from roadflow.plans.catalog import named_queries
from roadflow.plans.common import TRAINING_CUT_OFF
from roadflow.plans.common_sql import (
    FRAMES,
    IMAGES,
    RESULTS,
    ROAD_USERS,
    TYPE_COUNTS,
    count_classes,
)
from roadflow.sources.inputs import Tables, create_local_dataframe
from tests.samples import BASE_DATE, at, make_facts_df, frame
from tests.support import assert_rows_equal, connect_duckdb

parametrize_datasets = pytest.mark.parametrize("tables", ["generated", "awkward"])


def load_frames(folder) -> pd.DataFrame:
    return (
        connect_duckdb(folder)
        .sql(f"SELECT *, hour(captured_at) AS hour FROM {FRAMES}")
        .df()
    )


def reference_mean(pdf, history, value_col, *groupings) -> pd.Series:
    """Return each row's historical mean of `value_col`, from the first grouping that has one."""
    result = pd.Series(np.nan, pdf.index)
    for keys in groupings:
        means = history.groupby(keys)[value_col].mean().rename("mean")
        result = result.fillna(pdf.join(means, on=keys)["mean"])
    return result


@pytest.mark.parametrize("name", [n for n in named_queries() if hasattr(models, n)])
def test_empty_facts_produce_empty_model(spark, folders, name):
    expected = [(0, None, None, None, None)] if name == "inference_cost_model" else []
    assert_rows_equal(getattr(models, name)(spark, folders["empty"]), expected)


def test_forecast_beats_hourly_mean_baseline(spark, warehouse, folders):
    frames = load_frames(folders["generated"])
    history = frames[frames.captured_at < TRAINING_CUT_OFF]
    facts_df = Tables(spark, folders["generated"]).facts
    forecast = training.write_forecast(warehouse, facts_df, TRAINING_CUT_OFF).toPandas()

    hours = [TRAINING_CUT_OFF + timedelta(hours=n) for n in range(72)]
    assert sorted(zip(forecast.camera_id, forecast.hour_start)) == [
        (camera, hour) for camera in sorted(set(history.camera_id)) for hour in hours
    ]
    frames["hour_start"], forecast["hour"] = (
        frames.captured_at.dt.floor("h"),
        forecast.hour_start.dt.hour,
    )
    actual = reference_mean(forecast, frames, "total", ["camera_id", "hour_start"])
    np.testing.assert_allclose(forecast.actual_avg, actual)
    baseline = reference_mean(
        forecast, history, "total", ["camera_id", "hour"], ["camera_id"]
    )
    errors = warehouse.table("models/forecast_errors").read().first()
    assert errors.baseline_error == pytest.approx((baseline - actual).abs().mean())
    assert errors.model_error == pytest.approx(
        (forecast.forecast_avg - actual).abs().mean()
    )
    assert errors.model_error < 0.8 * errors.baseline_error


def test_congestion_predictions_beat_hourly_rate_baseline(spark, warehouse, folders):
    frames = load_frames(folders["generated"]).eval("high = total >= 45")
    history = frames[frames.captured_at < TRAINING_CUT_OFF]
    holdout = frames[frames.camera_id.isin(history.camera_id)].drop(history.index)
    facts_df = Tables(spark, folders["generated"]).facts
    predictions = training.write_congestion_predictions(
        warehouse, facts_df, TRAINING_CUT_OFF
    ).toPandas()

    predictions = predictions.merge(
        holdout, on=list(FRAME_KEY), how="outer", validate="1:1"
    )
    assert (
        predictions.is_high == predictions.high
    ).all() and predictions.high_probability.between(0, 1).all()
    baseline = reference_mean(
        predictions, history, "high", ["camera_id", "hour"], ["camera_id"]
    )
    errors = warehouse.table("models/prediction_errors").read().first()
    assert errors.baseline_error == pytest.approx(
        ((baseline - predictions.high) ** 2).mean()
    )
    assert errors.model_error == pytest.approx(
        ((predictions.high_probability - predictions.high) ** 2).mean()
    )
    assert errors.model_error < 0.8 * errors.baseline_error


def test_frames_at_or_after_cut_off_do_not_leak_into_predictions(spark):
    history = [
        frame("a", "c", at(1), 50),
        frame("b", "c", at(2), 10),
        frame("c", "odd", at(1), -4),
    ]

    def predict(holdout_total):
        facts_df = make_facts_df(
            spark, *history, *history, frame("z", "c", at(24), holdout_total)
        )
        forecast = (
            seasonal.forecast_hourly_traffic(facts_df, at(24))
            .drop("actual_avg")
            .collect()
        )
        probabilities = (
            seasonal.predict_congestion(facts_df, at(24)).drop("is_high").collect()
        )
        return sorted(forecast), probabilities

    forecast, probabilities = predict(0)
    assert (forecast, probabilities) == predict(900)
    assert len(forecast) == 144 and all(0 <= row.forecast_avg <= 50 for row in forecast)


@parametrize_datasets
def test_learned_fallback_counts_are_comparable_to_hourly_mean_baseline(
    spark, folders, tables
):
    sql = connect_duckdb(folders[tables]).sql
    history = sql(f"SELECT *, hour(captured_at) AS hour FROM {TYPE_COUNTS}").df()
    expected = sql(f"""SELECT result_seq, vehicle_type_id, camera_id,
                   hour(coalesce(captured_at, scored_at)) AS hour,
                   if(error_text IS NULL, {count_classes("classes", "class_id")}, NULL)::DOUBLE AS seen
            FROM {RESULTS}, {ROAD_USERS}""").df()
    estimates = models.learn_fallback_counts(spark, folders[tables]).toPandas()
    estimates = estimates.merge(
        expected, on=["result_seq", "vehicle_type_id"], how="outer", validate="1:1"
    )

    np.testing.assert_array_equal(estimates.observed_count, estimates.seen)
    assert (estimates.estimated_count >= 0).all()
    keys = ["vehicle_type_id", "camera_id", "hour"]
    baseline = reference_mean(estimates, history, "n", keys, keys[:2], keys[:1])
    model_error = (estimates.estimated_count - estimates.seen).abs().mean()
    assert model_error <= 1.05 * (baseline - estimates.seen).abs().mean()


@parametrize_datasets
def test_clusters_converge_with_inertia_no_worse_than_naive_split(
    spark, folders, tables
):
    frames = load_frames(folders[tables])
    means = frames.pivot_table("total", "camera_id", frames.hour // 4).dropna()
    profiles = means.div(means.sum(axis=1), axis=0)[means.sum(axis=1) > 0]
    assignments = models.cluster_camera_profiles(spark, folders[tables]).toPandas()
    assignments = assignments.set_index("camera_id").sort_index()

    assert list(assignments.index) == list(profiles.index) and set(
        assignments.cluster_id
    ) == {0, 1, 2, 3}
    assert (
        assignments.frames == frames.groupby("camera_id").size()[assignments.index]
    ).all()
    centroids = profiles.groupby(assignments.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == assignments.cluster_id).all()
    np.testing.assert_allclose(
        assignments.centre_distance, distances.min(axis=1), atol=1e-12
    )
    naive_split = profiles.groupby(
        [profiles[1] > profiles[1].mean(), profiles[4] > profiles[4].mean()]
    )
    naive_inertia = ((profiles - naive_split.transform("mean")) ** 2).to_numpy().sum()
    assert (assignments.centre_distance**2).sum() <= naive_inertia + 1e-12


@pytest.mark.parametrize("shapes", [1, 3, 4])
def test_one_cluster_per_distinct_profile_up_to_four(spark, shapes):
    frames = [
        frame(f"e{block}", f"c{shape}-{copy}", at(4 * block), 10 + shape * (block == 0))
        for shape in range(shapes)
        for copy in range(3)
        for block in range(6)
    ]
    result = clustering.cluster_camera_profiles(make_facts_df(spark, *frames))
    assert_rows_equal(
        result.centres.select("cluster_id", "cameras"), [(n, 3) for n in range(shapes)]
    )


def test_outlier_profile_among_many_cameras_gets_own_cluster(spark):
    noise = np.random.default_rng(0).integers(0, 2, (1501, 6)).tolist()
    peak_blocks = [n % 3 for n in range(1500)] + [5]
    frames = [
        frame(
            f"e{block}",
            f"c{n}",
            at(4 * block),
            [20 + 200 * (block == peak) + noise[n][block]],
        )
        for n, peak in enumerate(peak_blocks)
        for block in range(6)
    ]
    result = clustering.cluster_camera_profiles(make_facts_df(spark, *frames))
    assert_rows_equal(result.centres.select("cameras"), [(1,), (500,), (500,), (500,)])


@pytest.mark.parametrize(
    "fit", [clustering.cluster_camera_profiles, hour_adjustment.hour_adjusted_volume]
)
def test_fit_raises_when_not_converged(spark, folders, fit, monkeypatch):
    monkeypatch.setattr(clustering, "SETTLED_SHARE", -1)
    with pytest.raises(RuntimeError, match="had not settled"):
        fit(Tables(spark, folders["generated"]).facts, max_passes=1)


@parametrize_datasets
def test_adjusted_volumes_match_iterative_proportional_fitting(spark, folders, tables):
    frames = load_frames(folders[tables]).assign(
        total=lambda pdf: pdf.total.clip(lower=0)
    )
    frame_counts = pd.crosstab(frames.camera_id, frames.hour)
    camera_totals = frames.groupby("camera_id").total.sum().to_numpy()
    hour_totals = frames.groupby("hour").total.sum().to_numpy()
    hour_factors = np.ones(len(hour_totals))
    for _ in range(2000):
        camera_levels = camera_totals / (frame_counts.to_numpy() @ hour_factors)
        hour_factors = hour_totals / (camera_levels @ frame_counts.to_numpy())
        hour_factors /= hour_factors.mean()
    frames_per_camera = frame_counts.sum(axis=1).tolist()
    assert_rows_equal(
        models.hour_adjusted_volume(spark, folders[tables]),
        list(
            zip(
                frame_counts.index,
                frames_per_camera,
                (camera_totals / frames_per_camera).tolist(),
                camera_levels.tolist(),
            )
        ),
    )


def test_camera_levels_are_recovered_with_minimal_hour_overlap(spark):
    hour_factors = [1 + hour**2 for hour in range(23)] + [0]
    frames = [
        frame(
            f"e{hour}",
            f"c{start_hour}",
            at(hour),
            start_hour % 5 * 7 * hour_factors[hour] + hour_factors[hour],
        )
        for start_hour in range(23)
        for hour in (start_hour, start_hour + 1)
    ]
    facts_df = make_facts_df(spark, *frames, frame("e", "dark", at(3), -2))
    assert_rows_equal(
        hour_adjustment.hour_adjusted_volume(facts_df).select(
            "camera_id", "adjusted_avg"
        ),
        [
            ("dark", 0.0),
            *[(f"c{n}", (n % 5 * 7 + 1) * sum(hour_factors) / 24) for n in range(23)],
        ],
    )


@parametrize_datasets
def test_cost_model_matches_least_squares_fit(spark, folders, tables):
    observations = connect_duckdb(folders[tables]).sql(
        f"""SELECT min(ms), 1, any_value(file_size_bytes), sum(n) FROM (
                SELECT event_id, image_id, vehicle_type_id, min(inference_time_ms) AS ms,
                       max(vehicle_count) AS n
                FROM fact_traffic_flow GROUP BY ALL
            ) JOIN {IMAGES} USING (image_id) GROUP BY event_id, image_id"""
    )
    data = np.array(observations.fetchall(), float)
    coefficients, (sum_squared_residuals,), *_ = np.linalg.lstsq(
        data[:, 1:], data[:, 0]
    )
    expected = (
        len(data),
        *coefficients.tolist(),
        float(np.sqrt(sum_squared_residuals / len(data))),
    )
    assert_rows_equal(models.inference_cost_model(spark, folders[tables]), [expected])


@pytest.mark.parametrize("bytes_per_car", [0, 7])
def test_cost_model_is_null_when_features_are_constant_or_collinear(
    spark, bytes_per_car
):
    facts_df = make_facts_df(
        spark, *[frame(f"e{n}", "c", BASE_DATE, n, ms=n * n) for n in range(9)]
    )
    image_rows = [
        (n, f"i-e{n}", "", "", 1000 + n * bytes_per_car, "", BASE_DATE)
        for n in range(9)
    ]
    result_df = inference_cost.inference_cost_model(
        facts_df, create_local_dataframe(spark, image_rows, schemas.IMAGES)
    )
    assert_rows_equal(result_df, [(9, None, None, None, None)])
