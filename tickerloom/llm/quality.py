"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007), so training solves
one linear system whose size does not depend on the number of examples. Each partition computes a
partial sum of that system.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnOrName
from tickerloom.llm.calibration import fit_isotonic_regression
from tickerloom.llm.samples import sample_labelled_texts
from tickerloom.llm.text_statistics import NAMES, compute_text_statistics
from tickerloom.llm.workers import map_arrays, map_texts
from tickerloom.scratch import materialize

# Clip z-scores so that an outlier is scored like the nearest training examples, rather than having
# near-zero kernel similarity to all of them.
_MAX_Z_SCORE = 3.0
# Floor the standard deviation so that noise in a near-constant statistic cannot dominate the rest.
_MIN_SCALE = 0.05
_CALIBRATION_STEP = 0.01


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map that approximates a Gaussian kernel on standardized statistics."""

    means: np.ndarray
    scales: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        standardized = (statistics - self.means) / self.scales
        angles = standardized.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            self.frequencies.shape[1]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights on Fourier features, with an isotonic calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    rates: np.ndarray

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text has label 1.

        Null, empty and whitespace-only texts score 0. Rows are scored independently of each
        other.
        """
        return map_texts(text, self._score, "double")

    def _score(self, texts: list[str]) -> np.ndarray:
        statistics = compute_text_statistics(texts)
        scores = np.interp(
            self.features(statistics) @ self.weights, self.knots, self.rates
        )
        return np.where(
            statistics[:, NAMES.index("log_words")] > 0, scores.round(9), 0.0
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 100_000,
    frequencies: int = 128,
    bandwidth: float = math.sqrt(2 * len(NAMES)),
    ridge: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Train on the ``text`` of documents labelled 0 or 1 in ``labels``, joined on ``doc_id``.

    Other labels and columns are ignored, null text is treated as empty, and duplicate documents
    are kept. With no training examples, every text that contains a word scores 0.5.

    Args:
        max_examples: Maximum number of labelled documents to train on, sampled uniformly.
        frequencies: Number of random projections. Each yields a sine and a cosine feature.
        bandwidth: Kernel bandwidth. Defaults to the typical distance between two texts.
        ridge: L2 regularization strength.
    """
    statistics = map_texts(
        "text", lambda texts: list(compute_text_statistics(texts)), "array<double>"
    )
    examples = materialize(
        sample_labelled_texts(documents, labels, label, max_examples).select(
            statistics.alias("statistics"), "label"
        )
    )
    projections = np.random.default_rng(seed).normal(size=(len(NAMES), frequencies))
    feature_map = FourierFeatures(
        *_compute_means_and_scales(examples), projections / bandwidth
    )
    equations = _compute_normal_equations(examples, feature_map)
    # Avoid ``linalg.inv``: OpenBLAS's threaded LU can hang in a process that has forked the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1], "U")
    inverse_gram = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse_gram @ equations[:, -1]
    return QualityModel(
        feature_map, weights, *_calibrate(examples, feature_map, weights, inverse_gram)
    )


def _to_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(NAMES))


def _compute_means_and_scales(examples: DataFrame) -> np.ndarray:
    columns = [F.col("statistics")[index] for index in range(len(NAMES))]
    means = F.array(*(F.coalesce(F.avg(column), F.lit(0.0)) for column in columns))
    scales = F.array(
        *(F.greatest(F.stddev_pop(column), F.lit(_MIN_SCALE)) for column in columns)
    )
    return np.array(examples.agg(means, scales).first())


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> np.ndarray:
    """Return the upper triangle of the Gram matrix ``X.T @ X``, augmented with ``X.T @ y``."""
    num_features = 2 * feature_map.frequencies.shape[1]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_features, num_features + 1))
        for batch in batches:
            features = feature_map(_to_matrix(batch["statistics"]))
            sums += features.T @ np.column_stack([features, batch["label"]])
        flat_indices = np.flatnonzero(np.triu(sums))
        yield pa.record_batch({"cell": flat_indices, "sum": sums.flat[flat_indices]})

    partial_sums = examples.mapInArrow(sum_partition, "cell bigint, sum double")
    flat_indices, sums = partial_sums.groupBy("cell").sum("sum").toArrow().columns
    equations = np.zeros((num_features, num_features + 1))
    equations.flat[flat_indices.to_numpy()] = sums.to_numpy()
    return equations


def _calibrate(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    inverse_gram: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of the labels on the leave-one-out scores."""

    def predict_leave_one_out(statistics: pa.ListArray, labels: pa.Array) -> np.ndarray:
        features = feature_map(_to_matrix(statistics))
        leverage = (features @ inverse_gram * features).sum(axis=1)
        return (
            (features @ weights - leverage * labels.to_numpy()) / (1 - leverage)
        ).clip(-1, 2)

    score_bin = F.round(
        map_arrays(predict_leave_one_out, "double", "statistics", "label")
        / _CALIBRATION_STEP
    )
    grouped_by_bin = examples.select(score_bin.alias("step"), "label").groupBy("step")
    if not (
        bin_stats := sorted(grouped_by_bin.agg(F.avg("label"), F.count("*")).collect())
    ):
        return np.zeros(1), np.full(1, 0.5)
    bins, positive_rates, counts = np.array(bin_stats).T
    return fit_isotonic_regression(bins * _CALIBRATION_STEP, positive_rates, counts)
