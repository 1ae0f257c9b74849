"""Train a text quality classifier on trusted and unlabelled documents, without negative labels.

The model minimises the non-negative unbiased risk of Kiryo et al. ("Positive-Unlabeled Learning
with Non-Negative Risk Estimator", 2017). The class prior that this requires comes from
best bin estimation (Garg et al., "Mixture Proportion Estimation and PU Learning", 2021).

The model is linear in the hashed n-grams and text features of ``text_profiles``. Rows are not
sampled: each Newton-like step is one full Spark pass that sums the risk and its derivatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tablewright.llm.learning import sigmoid
from tablewright.llm.text_profiles import N_FEATURES, decode_profiles
from tablewright.llm.words import map_slices, iter_slices
from tablewright.runtime import materialize

# The L2 penalty is _RIDGE_ROWS divided by the trusted row count, with a floor of _LEAST_RIDGE.
_RIDGE_ROWS, _LEAST_RIDGE = 0.2, 2e-4
# Ranking documents to estimate the prior needs stronger regularisation than classifying them.
_RANKING_RIDGE = 60
_MAX_PASSES = 15
_RISK_TOLERANCE = 1e-3
_MARGIN_BINS = np.linspace(-8, 8, 1601)
# Underestimating the prior rejects good documents, so use a wide confidence bound.
_CONFIDENCE_Z_SCORE = 10
_ROWS_PER_TASK = 200_000
_TREE_FAN_IN = 16


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Feature weights and the class prior: the estimated fraction of good unlabelled documents."""

    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls, trusted: DataFrame, unlabelled: DataFrame, prior: float | None = None
    ) -> QualityModel:
        """Fit on the ``profile`` of all rows of both inputs; ``unlabelled`` should be materialized.

        Trusted rows should resemble the good unlabelled rows, and may overlap with them. Texts are
        not weighted by length, duplicate rows count each time, and null profiles and other
        columns are ignored. If either input is empty, every score is 0.5.
        """
        fold_col = pmod(xxhash64("profile"), lit(2)).alias("half")
        df = materialize(
            trusted.select("profile", fold_col, lit(True).alias("is_trusted"))
        )
        df = df.union(unlabelled.select("profile", fold_col, lit(False))).dropna()
        sizes = np.zeros((2, 2))
        for fold, is_trusted, n_rows in (
            df.groupBy("half", "is_trusted").count().collect()
        ):
            sizes[fold, int(is_trusted)] = n_rows
        if not sizes.sum(axis=0).all():
            return cls(np.zeros(N_FEATURES), 0.5 if prior is None else prior)

        # Each task returns a matrix, so keep partitions large enough to amortise that cost.
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        df = df.coalesce(max(int(sizes.sum()) // _ROWS_PER_TASK, parallelism))
        ridge = max(_RIDGE_ROWS / sizes[:, 1].sum(), _LEAST_RIDGE)
        prior = (
            _estimate_prior(df, sizes, ridge * _RANKING_RIDGE)
            if prior is None
            else prior
        )
        return cls(_minimise_risk(df, [1, prior] / sizes.sum(axis=0), ridge), prior)

    def score(self, profile: Column | str) -> Column:
        """Return a quality score from 0 to 1, where 0.5 and above is classified as good."""
        weights = self.weights
        return map_slices(
            profile, lambda batch: sigmoid(decode_profiles(batch) @ weights), "double"
        )


def risk_terms(
    weights: np.ndarray,
    shares: np.ndarray,
    features: np.ndarray,
    is_trusted: np.ndarray,
) -> np.ndarray:
    """Compute a batch's part of ``prior * R+(P)`` and ``R-(U) - prior * R-(P)`` with sigmoid loss.

    The sample weight is ``shares[0]`` for unlabelled rows and ``shares[1]`` for trusted rows. The
    first two result rows each hold a term's value followed by its gradient. The rest hold a zero
    column followed by a positive semi-definite approximation of the Hessian of the terms' sum.
    """
    scores = sigmoid(features @ weights)
    pos_weight = is_trusted * shares[1]
    neg_weight = ~is_trusted * shares[0] - pos_weight
    slopes = scores * (1 - scores)
    terms = np.zeros((N_FEATURES + 2, N_FEATURES + 1))
    terms[:2, 0] = pos_weight @ (1 - scores), neg_weight @ scores
    terms[:2, 1:] = np.array([-pos_weight * slopes, neg_weight * slopes]) @ features
    terms[2:, 1:] = _gram_matrix(
        features * np.sqrt(np.abs(neg_weight) * slopes / 2)[:, None]
    )
    return terms


def _minimise_risk(df: DataFrame, shares: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise ``pos_risk + max(0, neg_risk)`` from ``risk_terms``, plus the L2 penalty.

    ``neg_risk`` estimates the loss on bad documents. A negative value indicates overfitting, so a
    step follows its gradient only as far as zero. A step that increases the risk is halved.
    """
    weights = np.zeros(N_FEATURES)
    step = np.zeros(N_FEATURES)
    best_risk = math.inf
    for _ in range(_MAX_PASSES):
        trial = weights + step
        terms = _tree_sum(df.drop("half"), partial(risk_terms, trial, shares))
        (pos_risk, neg_risk), gradients = terms[:2, 0], terms[:2, 1:] + np.outer(
            [ridge, 0], trial
        )
        risk = pos_risk + max(neg_risk, 0) + ridge * trial @ trial / 2
        if risk >= best_risk:
            step = step / 2
            continue
        weights = trial
        improvement = best_risk - risk
        best_risk = risk
        if improvement < _RISK_TOLERANCE:
            break
        pos_step, neg_step = -_solve_ridge(terms[2:, 1:], gradients.T, ridge).T
        slack = neg_risk + gradients[1] @ pos_step
        decrease = -gradients[1] @ neg_step
        step = pos_step + neg_step * (
            max(slack, 0) / decrease if max(slack, 0) < decrease else 1
        )
    return weights


def _estimate_prior(df: DataFrame, sizes: np.ndarray, ridge: float) -> float:
    """Estimate the class prior as the ratio of unlabelled to trusted fractions above a cutoff.

    Each of two folds is ranked by a trusted-versus-unlabelled regression fitted on the other.
    The cutoff is chosen to minimise the upper confidence bound of the ratio.
    """

    def normal_equations(
        features: np.ndarray, folds: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        augmented = np.column_stack([features, 4 * labels - 2])
        augmented /= np.sqrt(sizes[folds, labels.astype(int)])[:, None]
        return np.array([_gram_matrix(augmented[folds == fold]) for fold in (0, 1)])

    coefs = [
        _solve_ridge(s[:-1, :-1], s[-1, :-1], ridge)
        for s in _tree_sum(df, normal_equations)
    ]

    def bin_margins(
        features: np.ndarray, folds: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        margins = np.where(folds, features @ coefs[0], features @ coefs[1])
        counts = np.zeros((2, len(_MARGIN_BINS) + 1))
        np.add.at(
            counts, (labels.astype(int), np.searchsorted(_MARGIN_BINS, -margins)), 1
        )
        return counts

    # A pseudocount of one per class in the top bin keeps every ratio finite.
    unlabelled, trusted = _tree_sum(df, bin_margins).cumsum(axis=1) + 1
    ratios = unlabelled / unlabelled[-1] / (trusted / trusted[-1])
    upper_bounds = np.log(ratios) + _CONFIDENCE_Z_SCORE * np.sqrt(
        1 / trusted - 1 / trusted[-1]
    )
    return min(float(ratios[np.argmin(upper_bounds)]), 1.0)


def _tree_sum(df: DataFrame, batch_fn: Callable[..., np.ndarray]) -> np.ndarray:
    """Sum ``batch_fn(features, *other_columns)`` over all rows using tree aggregation."""

    def sum_to_batch(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(arrays)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"shape": [total.shape], "values": [total.tobytes()]})

    def to_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for shape, values in zip(*batch.columns):
                yield np.frombuffer(values.as_buffer()).reshape(shape.as_py())

    def evaluate(batch: pa.RecordBatch) -> np.ndarray:
        other_columns = (
            values.to_numpy(zero_copy_only=False) for values in batch.columns[1:]
        )
        return batch_fn(decode_profiles(batch[0]), *other_columns)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sum_to_batch(
            evaluate(batch[part]) for batch in batches for part in iter_slices(batch[0])
        )

    sums = df.mapInArrow(sum_partition, "shape array<long>, values binary")
    n_sums = df.rdd.getNumPartitions()
    while n_sums > _TREE_FAN_IN:
        n_sums = -(-n_sums // _TREE_FAN_IN)
        sums = sums.repartition(n_sums).mapInArrow(
            lambda b: sum_to_batch(to_arrays(b)), sums.schema
        )
    return sum(to_arrays(sums.toArrow().to_batches()))


def _gram_matrix(matrix: np.ndarray) -> np.ndarray:
    return matrix.T @ matrix


def _solve_ridge(matrix: np.ndarray, target: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(matrix + ridge * np.eye(len(target)), target)
