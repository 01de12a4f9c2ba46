"""Document quality classifier: calibrated kernel ridge regression over document statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random Features for
Large-Scale Kernel Machines", 2007). Each partition accumulates its own normal equations, so training
uses all labelled rows while only a fixed-size matrix is collected to the driver. The equations are
accumulated per fold, which gives every row an out-of-fold score. Isotonic regression on those scores
calibrates them into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.corpus import hash_group_id
from roadflow.llm.tasks import Columns, map_partitions
from roadflow.operators.keys import join_skewed_lookup
from roadflow.sources.scratch import materialize

_FOLDS = 3
# Histogram bins per unit of ridge score. Scores are clipped to [-1, 2] before binning.
_SCORE_STEPS = 1000


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, plus an intercept column."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, kernel_widths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample features for a kernel with standard deviation `kernel_widths[i]` along statistic `i`."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(kernel_widths), n_features)) / kernel_widths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


def fit_isotonic_regression(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Pool adjacent violators over ascending scores; return each pool's mean score and positive rate."""
    pools = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    totals = np.transpose(pools)
    return totals[:2] / totals[2]


def _compute_kernel_widths(train_df: DataFrame, bandwidth: float) -> np.ndarray:
    """Scale kernel widths by standard deviation so statistics count equally regardless of units."""
    by_position = train_df.select(F.posexplode("statistics")).groupBy("pos")
    stddevs = by_position.agg(F.round(F.stddev_pop("col"), 6)).orderBy("pos").collect()
    return (
        np.array([stddev or 1.0 for _, stddev in stddevs])
        * bandwidth
        * np.sqrt(len(stddevs))
    )


def _build_normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return each fold's normal equations as the augmented matrix `[X^T X | X^T y]`."""
    n_weights = len(features.phases) + 1
    schema = "line long, products array<double>"

    def to_columns(matrix: np.ndarray, row_indices: np.ndarray) -> Columns:
        offsets = np.arange(len(row_indices) + 1) * (n_weights + 1)
        return {
            "line": row_indices,
            "products": pa.ListArray.from_arrays(offsets, matrix.ravel()),
        }

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros((_FOLDS, n_weights, n_weights + 1))
        for batch in batches:
            statistics = _to_matrix(batch["statistics"])
            labels = batch["label"].to_numpy()
            for fold, total in enumerate(totals):
                in_fold = batch["fold"].to_numpy() == fold
                design_matrix = features(statistics[in_fold])
                total += design_matrix.T @ np.column_stack(
                    [design_matrix, labels[in_fold]]
                )
        if totals.any():
            yield to_columns(totals, np.arange(_FOLDS * n_weights))

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros((_FOLDS * n_weights, n_weights + 1))
        for batch in batches:
            np.add.at(totals, batch["line"].to_numpy(), _to_matrix(batch["products"]))
        nonzero_rows = np.flatnonzero(totals.any(axis=1))
        yield to_columns(totals[nonzero_rows], nonzero_rows)

    partial_sums_df = map_partitions(train_df, sum_partition, schema)
    merged = map_partitions(
        partial_sums_df.repartition("line"), merge_partial_sums, schema
    ).toArrow()
    equations = np.zeros((_FOLDS * n_weights, n_weights + 1))
    equations[merged["line"].to_numpy()] = _to_matrix(
        merged["products"].combine_chunks()
    )
    return equations.reshape(_FOLDS, n_weights, n_weights + 1)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _fit_calibration_curve(
    train_df: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> np.ndarray:
    """Fit an isotonic calibration curve to the out-of-fold scores from `weights[fold]`."""

    def score_out_of_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            scores = features(_to_matrix(batch["statistics"])) @ weights.T
            oof_scores = scores[np.arange(batch.num_rows), batch["fold"].to_numpy()]
            bins = np.rint(oof_scores.clip(-1, 2) * _SCORE_STEPS).astype(np.int64)
            yield {"step": bins, "label": batch["label"]}

    scored_df = map_partitions(train_df, score_out_of_fold, "step long, label double")
    histogram = scored_df.groupBy("step").agg(F.sum("label"), F.count("*")).collect()
    bins, positives, counts = np.array(sorted(histogram)).T
    return fit_isotonic_regression(bins / _SCORE_STEPS, positives, counts)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. If `features` is None, it is untrained and scores every row 0.5."""

    features: FourierFeatures | None = None
    weights: np.ndarray | None = None
    calibration: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels_df: DataFrame,
        n_features: int = 384,
        bandwidth: float = 1.0,
        ridge: float = 0.1,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on `compute_document_statistics` output to predict `quality` (0 or 1) in `labels_df`.

        Null labels and labels with no matching document are ignored. Multiple labels for the same
        `doc_id` are averaged. Other columns are ignored.
        """
        targets_df = labels_df.select(
            "doc_id", F.col("quality").cast("double")
        ).dropna()
        targets_df = targets_df.groupBy("doc_id").agg(F.avg("quality").alias("label"))
        train_df = join_skewed_lookup(
            statistics.select("doc_id", "statistics"), targets_df, "doc_id"
        )
        fold = hash_group_id(_FOLDS, "statistics").alias("fold")
        train_df = materialize(
            train_df.select("statistics", "label", fold), "quality-examples"
        )
        kernel_widths = _compute_kernel_widths(train_df, bandwidth)
        if not len(kernel_widths):
            return cls()
        features = FourierFeatures.draw(kernel_widths, n_features, seed)
        fold_sums = _build_normal_equations(train_df, features)
        total = fold_sums.sum(axis=0)
        oof_weights = np.stack(
            [_solve_ridge(total - fold_sum, ridge) for fold_sum in fold_sums]
        )
        return cls(
            features,
            _solve_ridge(total, ridge),
            _fit_calibration_curve(train_df, features, oof_weights),
        )

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability (0 to 1) that its label is 1.

        Rows are scored independently, so identical texts get the same score. A null text gets the
        same score as an empty one.
        """

        def score_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                scores = np.full(batch.num_rows, 0.5)
                if self.features:
                    ridge_scores = (
                        self.features(_to_matrix(batch["statistics"])) @ self.weights
                    )
                    scores = (
                        np.interp(ridge_scores, *self.calibration).clip(0, 1).round(9)
                    )
                yield {"doc_id": batch["doc_id"], "score": scores}

        input_df = statistics.select("doc_id", "statistics")
        return map_partitions(input_df, score_rows, "doc_id long, score double")
