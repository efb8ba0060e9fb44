"""Document quality classifier: kernel ridge regression on text statistics, with probability calibration.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel, which reduces training to a
fixed-size linear system. Each partition accumulates its rows into per-fold normal equations, so all labels are
used without collecting them to the driver. Cross-validation selects the ridge penalty and provides the unbiased
out-of-fold scores used for isotonic calibration.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.llm.arrays import to_matrix
from gapscout.llm.tasks import Batches, map_arrays, map_partitions, sum_over_partitions
from gapscout.llm.text_statistics import STATISTICS, text_statistics
from gapscout.operators.skew import prefilter_by_bitmap, skew_join
from gapscout.scratch import materialize

MIN_SCORE = 0.3
_N_FOLDS = 5
_RIDGE_PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)
# Lower bound on the standard deviation, so that standardisation doesn't amplify near-constant statistics.
_MIN_SPREAD = 0.05
# Bin width for raw scores, which are clipped to [-1, 2], so the calibration curve has at most 1,501 points.
_CALIBRATION_STEP = 0.002
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose inner products approximate a Gaussian kernel on the standardised statistics."""

    lowest: np.ndarray
    highest: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the features plus an intercept column. Statistics are clipped to the range seen in training."""
        cosines = np.cos(
            np.clip(statistics, self.lowest, self.highest) @ self.frequencies
            + self.phases
        )
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones(len(statistics))]
        )


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the calibrated probability of good quality, given the output of :func:`text_statistics`."""

        def predict_proba(batch: pa.Array) -> pa.Array:
            raw_scores = np.einsum(
                "ij,j->i", self.features(to_matrix(batch)), self.weights
            )
            return pa.array(
                np.interp(raw_scores, self.raw_scores, self.probabilities).round(9)
            )

        return map_arrays(predict_proba, "double", statistics)


def score_quality(
    documents: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and ``predicted`` (1 if ``score >= min_score``) for each document.

    The model is trained on ``labels`` by :func:`fit_quality_model`. Scores depend only on the text, so duplicate
    texts get the same score; null and empty texts are scored as having no words. Other columns are ignored, and an
    empty input returns no rows. Long texts are processed whole, so memory use grows with text length.
    """
    stats_df = materialize(
        documents.select("doc_id", text_statistics().alias("statistics"))
    )
    scored = stats_df.select(
        "doc_id", fit_quality_model(stats_df, labels).score("statistics").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def filter_by_quality(
    documents: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that :func:`score_quality` predicts to be good, preserving all columns.

    No text is shuffled, and statistics are computed twice only for labelled documents.
    """
    labelled = prefilter_by_bitmap(documents.select("doc_id", "text"), labels, "doc_id")
    model = fit_quality_model(
        labelled.select("doc_id", text_statistics().alias("statistics")), labels
    )
    return documents.filter(model.score(text_statistics()) >= min_score)


def fit_quality_model(
    stats_df: DataFrame, labels: DataFrame, n_features: int = 384, seed: int = 0
) -> QualityModel:
    """Fit a model on ``stats_df`` (``doc_id``, ``statistics``) and ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    Labels with a null id or value are ignored, and multiple labels for one id are averaged. With no training
    examples every text scores 0.5, and with only one class every text scores as that class.
    """
    targets = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("target"))
        .dropna()
    )
    # Assign duplicates to the same fold to prevent leakage between folds.
    fold = F.pmod(F.xxhash64("statistics"), F.lit(_N_FOLDS)).alias("fold")
    examples = materialize(
        skew_join(stats_df, targets, "doc_id").select("statistics", "target", fold)
    )
    examples = examples.coalesce(
        (n_examples := examples.count()) // _EXAMPLES_PER_TASK + 1
    )
    features = _sample_fourier_features(examples, n_features, seed)
    if not n_examples:
        return QualityModel(
            features, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
        )
    weights, fold_weights = _solve_ridge(_compute_gram_matrices(examples, features))
    return QualityModel(
        features, weights, *_fit_calibration_curve(examples, features, fold_weights)
    )


def isotonic_fit(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to ``values``, using pool adjacent violators (PAVA)."""
    pools = []
    for value, weight in zip(values, weights):
        length = 1
        while pools and pools[-1][0] > value:
            prev_value, prev_weight, prev_length = pools.pop()
            value = (value * weight + prev_value * prev_weight) / (weight + prev_weight)
            weight, length = weight + prev_weight, length + prev_length
        pools.append((value, weight, length))
    return np.repeat(
        [value for value, _, _ in pools], [length for _, _, length in pools]
    )


def _sample_fourier_features(
    examples: DataFrame, n_features: int, seed: int
) -> FourierFeatures:
    by_statistic = examples.select(
        F.posexplode("statistics").alias("position", "value")
    ).groupBy("position")
    summary = np.zeros((len(STATISTICS), 3))
    for position, *aggregates in by_statistic.agg(
        F.min("value"), F.max("value"), F.stddev_pop("value")
    ).collect():
        summary[position] = aggregates
    min_values, max_values, stddevs = summary.T
    # Choose the bandwidth so that the kernel decays to 1/e at the typical distance between two examples.
    bandwidth = np.maximum(stddevs, _MIN_SPREAD) * np.sqrt(len(STATISTICS))
    rng = np.random.default_rng(seed)
    frequencies = (
        rng.standard_normal((len(STATISTICS), n_features)) / bandwidth[:, None]
    )
    return FourierFeatures(
        min_values, max_values, frequencies, rng.uniform(0, 2 * np.pi, n_features)
    )


def _compute_gram_matrices(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, with the target appended as the last column."""

    def accumulate(grams: np.ndarray, batches: Batches) -> None:
        for batch in batches:
            rows = np.column_stack(
                [features(to_matrix(batch["statistics"])), batch["target"].to_numpy()]
            )
            for fold, gram in enumerate(grams):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                gram += fold_rows.T @ fold_rows

    n_columns = len(features.phases) + 2
    return sum_over_partitions(examples, accumulate, (_N_FOLDS, n_columns, n_columns))


def _solve_ridge(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-data and leave-one-fold-out weights for the penalty with the lowest cross-validation error."""
    total_gram = grams.sum(axis=0)

    def solve(gram: np.ndarray, penalty: float) -> np.ndarray:
        return np.linalg.solve(
            gram[:-1, :-1] + penalty * np.eye(len(gram) - 1), gram[:-1, -1]
        )

    def compute_cv_error(penalty: float) -> float:
        residual_coefs = (np.append(weights, -1) for weights in fold_weights[penalty])
        return sum(coefs @ gram @ coefs for coefs, gram in zip(residual_coefs, grams))

    fold_weights = {
        penalty: np.array([solve(total_gram - gram, penalty) for gram in grams])
        for penalty in _RIDGE_PENALTIES
    }
    best_penalty = min(_RIDGE_PENALTIES, key=compute_cv_error)
    return solve(total_gram, best_penalty), fold_weights[best_penalty]


def _fit_calibration_curve(
    examples: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def score_out_of_fold(batches: Batches):
        for batch in batches:
            weights = fold_weights[batch["fold"].to_numpy()]
            raw_scores = np.einsum(
                "ij,ij->i", features(to_matrix(batch["statistics"])), weights
            )
            yield {
                "step": np.rint(np.clip(raw_scores, -1, 2) / _CALIBRATION_STEP),
                "target": batch["target"],
            }

    scored = map_partitions(examples, score_out_of_fold, "step double, target double")
    bins, positive_rates, counts = np.array(
        sorted(scored.groupBy("step").agg(F.avg("target"), F.count("*")).collect())
    ).T
    return bins * _CALIBRATION_STEP, isotonic_fit(positive_rates, counts)
