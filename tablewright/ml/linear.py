"""Exact ridge and lasso regression on a few standardised features, in one pass over the data.

A linear model's squared error depends on the data only through the mean cross products of the
features and label. Spark computes these once, and they are reused to solve for every penalty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tablewright.ml.ensemble import compute_gram_matrix

_MAX_SWEEPS = 100_000
_STEP_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Moments:
    """Means and population covariances of the features and label, with the label last."""

    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[Column], label: Column
    ) -> Moments | None:
        """Compute the moments, or return None if ``df`` is empty. Values must not be null."""
        gram = compute_gram_matrix(df, [lit(1.0), *features, label])
        if gram is None:
            return None
        means = gram[0, 1:]
        return cls(means, gram[1:, 1:] - np.outer(means, means))

    def intercept(self, weights: np.ndarray) -> float:
        """Return the optimal unpenalised intercept for the given weights."""
        return float(self.means[-1] - weights @ self.means[:-1])

    def mse(self, weights: np.ndarray) -> float:
        """Return the mean squared error for the given weights and their optimal intercept."""
        residual_coefs = np.append(weights, -1.0)
        return max(float(residual_coefs @ self.covariance @ residual_coefs), 0.0)

    def ridge(self, penalty: float) -> np.ndarray:
        """Return the weights that minimise ``mse + penalty * sum(w ** 2)``."""
        gram = self.covariance[:-1, :-1]
        label_cov = self.covariance[:-1, -1]
        return np.linalg.solve(gram + penalty * np.eye(len(label_cov)), label_cov)

    def lasso(self, penalty: float) -> np.ndarray:
        """Find the weights that minimise ``mse / 2 + penalty * sum(abs(w))`` by coordinate descent."""
        gram = self.covariance[:-1, :-1]
        label_cov = self.covariance[:-1, -1]
        weights = np.zeros(len(label_cov))
        for _ in range(_MAX_SWEEPS):
            previous_weights = weights.copy()
            for j in np.flatnonzero(np.diag(gram) > 0):
                residual_cov = (
                    label_cov[j] - gram[j] @ weights + gram[j, j] * weights[j]
                )
                weights[j] = (
                    residual_cov - np.clip(residual_cov, -penalty, penalty)
                ) / gram[j, j]
            if np.abs(weights - previous_weights).max() < _STEP_TOLERANCE:
                break
        return weights
