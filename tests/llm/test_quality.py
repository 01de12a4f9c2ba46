"""Test the quality classifier's text statistics, kernel features, training and calibration."""

import numpy as np
import pyarrow as pa
import pytest

from roadflow.llm.quality import FourierFeatures, QualityModel, fit_isotonic_regression
from roadflow.llm.text_statistics import (
    compute_text_statistics,
    compute_document_statistics,
)
from tests.llm.samples import corpus, make_edge_case_rows, table

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values():
    statistics = compute_text_statistics(
        pa.array(["x y", "Buy now!\nbuy now!\nBUY 42 #", None, ""])
    )
    expected = {
        "upper_case": 4 / 26,
        "digits": 2 / 26,
        "exclamations": 2 / 26,
        "symbols": 1 / 26,
        "short_words": 6 / 7,
        "repeated_words": 3 / 7,
        "top_word": 2 / 7,
        "repeated_phrases": 1 / 7,
        "finished_lines": 2 / 3,
        "repeated_lines": 1 / 3,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)
    assert not any(values[2:].any() for values in statistics.values())


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    curve = fit_isotonic_regression(
        np.array([0.0, 1, 2, 3]), np.array([0, 1, 1, 2]), np.array([1, 1, 3, 2])
    )
    assert curve.tolist() == [[0, 1.75, 3], [0, 0.5, 1]]


def test_distributed_fit_matches_local_ridge_and_scores_are_calibrated(scattered):
    rng = np.random.default_rng(2)
    points = rng.uniform(-1, 1, (6000, 2)).astype(np.float32)
    probabilities = np.where(np.hypot(*points.T) < 0.7, 0.9, 0.2)
    labels = (rng.random(6000) < probabilities).astype(int)
    statistics = table(
        scattered, list(enumerate(points)), "doc_id long, statistics array<float>"
    )
    train_labels_df = table(scattered, list(enumerate(labels[:4000])), LABELS_SCHEMA)
    model = QualityModel.fit(statistics, train_labels_df, n_features=64, ridge=0.1)

    design = model.features(points[:4000])
    expected_weights = np.linalg.solve(
        design.T @ design + 0.1 * np.eye(65), design.T @ labels[:4000]
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)
    scores = np.array([row.score for row in sorted(model.score(statistics).collect())])
    assert abs(scores - probabilities)[4000:].mean() < 0.05


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(-6, 1)],
        [(-1, 0), (-4, None), (-6, 1), (-6, 0), (-7, 1), (None, 1), (77, 0)],
    ],
    ids=["none", "one", "odd"],
)
def test_scores_every_edge_case_row(spark, labels):
    statistics = compute_document_statistics(corpus(spark, make_edge_case_rows()))
    model = QualityModel.fit(
        statistics, table(spark, labels, LABELS_SCHEMA), n_features=16
    )
    result = model.score(statistics).collect()
    assert [row.doc_id for row in result] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert all(0 <= row.score <= 1 if labels else row.score == 0.5 for row in result)
    assert result[0].score == result[1].score
    assert model.score(compute_document_statistics(corpus(spark, []))).collect() == []
