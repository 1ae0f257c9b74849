"""Candidate Spark ML regressors for a predictor, configured to use the engineered features."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)

from tablewright.ml.features import LINEAR_FEATURES_COL, TREE_FEATURES_COL

RESIDUAL_COL = "_correction"
SEED = 42

_TREE_PARAMS = {
    "featuresCol": TREE_FEATURES_COL,
    "labelCol": RESIDUAL_COL,
    "minInstancesPerNode": 20,
}


def linear(**settings) -> Estimator:
    """Create a ridge regressor, solved in one pass using the normal equations."""
    column_params = {"featuresCol": LINEAR_FEATURES_COL, "labelCol": RESIDUAL_COL}
    return LinearRegression(**column_params | {"regParam": 0.005} | settings)


def tree(**settings) -> Estimator:
    return DecisionTreeRegressor(
        **_TREE_PARAMS | {"maxDepth": 5, "seed": SEED} | settings
    )


def forest(**settings) -> Estimator:
    defaults = {"numTrees": 16, "maxDepth": 6, "seed": SEED}
    return RandomForestRegressor(**_TREE_PARAMS | defaults | settings)


def boosted(**settings) -> Estimator:
    """Create a gradient-boosted tree regressor.

    A few trees are enough because boosting starts from the base prediction, not a constant.
    """
    defaults = {"maxIter": 8, "maxDepth": 3, "stepSize": 0.2, "seed": SEED}
    return GBTRegressor(**_TREE_PARAMS | defaults | settings)


def default_learners(seed: int = SEED) -> dict[str, Estimator]:
    return {
        "linear": linear(),
        "tree": tree(seed=seed),
        "forest": forest(seed=seed),
        "boosted": boosted(seed=seed),
    }
