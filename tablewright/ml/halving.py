"""Budgeted tree model selection by successive halving (Jamieson and Talwalkar, 2016).

All candidates start with a few trees, and the top half advance to the next round with more. The
budget limits trees rather than rows, so every trial uses the full training set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from tablewright.functions.metrics import root_mean_square
from tablewright.ml import learners
from tablewright.ml.inputs import steady
from tablewright.ml.training import TrainingSet
from tablewright.operators.columns import column
from tablewright.runtime import materialize

# Maps each family to its estimator factory and the parameter that sets the number of trees.
MODEL_FAMILIES = {
    "forest": (learners.forest, "numTrees"),
    "boosted": (learners.boosted, "maxIter"),
}


@dataclass(frozen=True, order=True)
class Candidate:
    """A family from ``MODEL_FAMILIES`` and a maximum depth. Sort order breaks ties."""

    max_depth: int
    kind: str

    def __post_init__(self) -> None:
        if self.kind not in MODEL_FAMILIES:
            raise ValueError(
                f"A model must be one of {list(MODEL_FAMILIES)}, not {self.kind}"
            )

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.max_depth}"

    def learner(self, n_trees: int) -> Estimator:
        factory, n_trees_param = MODEL_FAMILIES[self.kind]
        return factory(maxDepth=self.max_depth, **{n_trees_param: n_trees})


@dataclass(frozen=True)
class CandidateResult:
    """A candidate's result in one round."""

    round_no: int
    rank: int
    candidate: Candidate
    n_trees: int
    rmse: float
    is_kept: bool


def successive_halving(
    data: TrainingSet,
    validation: DataFrame,
    candidates: Sequence[Candidate],
    tree_counts: Sequence[int],
) -> tuple[Candidate, list[CandidateResult]]:
    """Run one round per entry in ``tree_counts`` and return the best candidate and all results.

    ``validation`` must not be empty. Training and validation features are computed once. In each
    round, candidates are fitted concurrently and scored in one pass.
    """
    remaining, results = sorted(set(candidates)), []
    if not (remaining and tree_counts):
        raise ValueError("A search needs candidates and at least one round")
    holdout_df = materialize(data.featurizer.prepared(validation, data.label))
    for round_no, n_trees in enumerate(tree_counts, start=1):
        fitted = data.fit(
            {candidate.name: candidate.learner(n_trees) for candidate in remaining}
        )
        scored, predictions = fitted.apply_models(holdout_df, fitted.models)
        errors = scored.select(
            *((p - column(data.label)).alias(n) for n, p in predictions.items())
        )
        scores = errors.agg(
            *(root_mean_square(column(name)) for name in predictions)
        ).first()
        ranked, n_promoted = (
            sorted(zip(map(steady, scores), remaining)),
            (len(remaining) + 1) // 2,
        )
        results += (
            CandidateResult(
                round_no, rank, candidate, n_trees, rmse, rank <= n_promoted
            )
            for rank, (rmse, candidate) in enumerate(ranked, start=1)
        )
        remaining = [candidate for _, candidate in ranked[:n_promoted]]
    return remaining[0], results
