"""Greedy ensemble selection (Caruana et al., ICML 2004) in one pass over the validation set.

For weights that sum to 1, an ensemble's mean squared error is ``w' G w``, where ``G`` is the Gram
matrix of mean pairwise error products. Spark computes ``G``, and the search needs no other data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame

from tablewright.operators.columns import column

MAX_SELECTION_ROUNDS = 25

_TIE_TOLERANCE = 1e-12
_ROUNDING_TOLERANCE = 1e-14


def compute_gram_matrix(df: DataFrame, values: Sequence[Column]) -> np.ndarray | None:
    """Return the symmetric matrix of mean pairwise products, or None if ``df`` is empty."""
    aliased = df.select(*(value.alias(f"v{i}") for i, value in enumerate(values)))
    pairs = combinations_with_replacement(aliased.columns, 2)
    means = aliased.selectExpr(*(f"avg({a} * {b})" for a, b in pairs)).first()
    if means[0] is None:
        return None
    upper = np.zeros((len(values), len(values)))
    upper[np.triu_indices(len(values))] = means
    return upper + np.triu(upper, 1).T


@dataclass(frozen=True)
class ErrorGramMatrix:
    """Mean pairwise products of model errors on one dataset, in the order of ``names``.

    Only the diagonal is stored. ``row`` fetches one model's matrix row and is called only for
    ensemble members, so a large matrix can stay in a table.
    """

    names: list[str]
    diagonal: np.ndarray
    row: Callable[[str], np.ndarray]

    @cached_property
    def _places(self) -> dict[str, int]:
        return {name: i for i, name in enumerate(self.names)}

    def rmse(self, weights: Mapping[str, float]) -> float:
        """Return the RMSE of a weighted average of the models. Weights need not sum to 1."""
        names = [name for name, weight in weights.items() if weight]
        indices = [self._places[name] for name in names]
        gram = np.diag(self.diagonal[indices])
        # The last row is filled in by symmetry, so it does not need to be fetched.
        for i, name in enumerate(names[:-1]):
            gram[i] = gram[:, i] = self.row(name)[indices]
        norm_weights = np.array([weights[name] for name in names]) / sum(
            weights.values()
        )
        mse = norm_weights @ gram @ norm_weights
        # Errors that cancel exactly leave rounding noise, which the square root would magnify.
        tolerance = _ROUNDING_TOLERANCE * (norm_weights @ np.abs(gram) @ norm_weights)
        return float(np.sqrt(mse)) if mse > tolerance else 0.0

    def greedy_picks(self, max_picks: int = MAX_SELECTION_ROUNDS) -> dict[str, int]:
        """Run forward selection with replacement and return the best ensemble's model counts.

        Ties are broken by name order, and by the smaller ensemble across rounds.
        """
        names, counts, ensembles = sorted(self.names), {}, []
        for _ in range(max_picks):
            counts = self._first_best(
                [counts | {name: counts.get(name, 0) + 1} for name in names]
            )
            ensembles.append(counts)
        return dict.fromkeys(names, 0) | self._first_best(ensembles)

    def _first_best(self, ensembles: list[dict[str, int]]) -> dict[str, int]:
        errors = np.array([self.rmse(ensemble) for ensemble in ensembles])
        return ensembles[np.argmax(errors <= errors.min() + _TIE_TOLERANCE)]


def fit_ensemble(
    validation: DataFrame,
    predictions: Mapping[str, Column],
    label: str,
    max_picks: int = MAX_SELECTION_ROUNDS,
) -> tuple[dict[str, float], ErrorGramMatrix]:
    """Return the non-zero ensemble weights and the error Gram matrix used to select them."""
    errors = [prediction - column(label) for prediction in predictions.values()]
    matrix = compute_gram_matrix(validation, errors)
    rows = dict(zip(predictions, matrix))
    gram = ErrorGramMatrix(list(predictions), matrix.diagonal(), rows.get)
    counts = gram.greedy_picks(max_picks)
    return {name: n / sum(counts.values()) for name, n in counts.items() if n}, gram
