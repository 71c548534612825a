"""Calibration of raw scores to probabilities, using counts aggregated in Spark."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_FIT_ITERATIONS = 200
_STEP_SIZES = 0.5 ** np.arange(30)


@dataclass(frozen=True)
class GumbelDistribution:
    """The Gumbel distribution of the maximum segment score in a random sequence.

    A sequence of length n is expected to have ``K * n * exp(-slope * score)`` segments that reach
    a score by chance (Karlin and Altschul, 1990). For exact log-odds the slope is 1.
    """

    slope: float = 1.0
    log_k: float = 0.0

    def probability(self, scores: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the CDF: the probability that a random sequence scores below each score."""
        return np.exp(-self.expected(scores, lengths))

    def expected(self, scores: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the E-value: the expected number of segments reaching each score by chance."""
        log_expected = self.log_k + np.log(np.maximum(lengths, 1)) - self.slope * scores
        return np.exp(np.clip(log_expected, -30, 6))


def fit_gumbel_distribution(
    scores: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    label_noise: float = 0.005,
) -> GumbelDistribution:
    """Fit a Gumbel distribution to binary labels by MAP estimation with Fisher scoring.

    A unit-variance normal prior centered on the theoretical parameters keeps the fit finite under
    perfect separation, and its mean is returned when there is no data. ``label_noise`` is the
    assumed fraction of incorrect labels, which stops a few of them from flattening the curve.
    """
    prior = np.array([1.0, 0.0])
    design_matrix = np.stack([-scores, np.ones_like(scores)], axis=1)

    def predict_proba(params: np.ndarray) -> np.ndarray:
        distribution = GumbelDistribution(*params)
        return label_noise + (1 - 2 * label_noise) * distribution.probability(
            scores, lengths
        )

    def log_posterior(params: np.ndarray) -> float:
        log_likelihood = np.log(np.abs(1 - labels - predict_proba(params))).sum()
        return (
            log_likelihood - ((params - prior) ** 2).sum() / 2
            if params[0] > 0
            else -np.inf
        )

    params = prior
    for _ in range(_MAX_FIT_ITERATIONS):
        probs = predict_proba(params)
        derivative = (label_noise - probs) * GumbelDistribution(*params).expected(
            scores, lengths
        )
        weighted_design = design_matrix.T * derivative / (probs * (1 - probs))
        gradient = weighted_design @ (labels - probs) - (params - prior)
        step = np.linalg.solve(
            weighted_design * derivative @ design_matrix + np.eye(2), gradient
        )
        threshold = log_posterior(params) + 1e-9
        candidates = (params + step_size * step for step_size in _STEP_SIZES)
        if (
            new_params := next(
                (c for c in candidates if log_posterior(c) > threshold), None
            )
        ) is None:
            break
        params = new_params
    return GumbelDistribution(*params.tolist())


def fit_isotonic_regression(
    scores: np.ndarray, rates: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a weighted, non-decreasing regression of rates on scores and return its knots.

    ``scores`` must be in ascending order. Uses the pool adjacent violators algorithm (PAVA), and
    each pool becomes one knot at its weighted mean score.
    """
    pools: list[np.ndarray] = []
    for pool in np.stack([scores * weights, rates * weights, weights], axis=1):
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, rate_sums, weight_sums = np.array(pools).T
    return score_sums / weight_sums, rate_sums / weight_sums
