"""Model selection beyond a single holdout: trials on custom splits and out-of-fold stacking."""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, nvl, try_divide, when

from tablewright.functions.metrics import root_mean_square
from tablewright.ml.predictor import GLOBAL_MEAN
from tablewright.ml.training import NoTrainingRowsError, training_set
from tablewright.operators.columns import column, union_all
from tablewright.runtime import (
    map_concurrently,
    materialize,
    materialize_with_metrics,
    run_concurrently,
)


@dataclass(frozen=True)
class TrialResult:
    """Holdout RMSE by model name, including ``global_mean``; no scores if either split is empty."""

    n_fit: int
    n_held_out: int
    rmse: dict[str, float]

    def errors(self, name: str) -> tuple[float | None, float | None]:
        """Return the RMSE of the global mean baseline and of the named model."""
        return self.rmse.get(GLOBAL_MEAN), self.rmse.get(name)


def run_trial(
    train_df: DataFrame,
    holdout_df: DataFrame,
    label: str,
    id_col: str,
    kinds: Mapping[str, str],
    candidates: Mapping[str, Estimator],
) -> TrialResult:
    """Fit the featurizer and all candidates on ``train_df`` only, and evaluate on ``holdout_df``."""
    n_fit, n_held_out = run_concurrently(
        train_df.sparkSession, train_df.count, holdout_df.count
    )
    if n_fit == 0 or n_held_out == 0:
        return TrialResult(n_fit, n_held_out, {})
    with training_set(train_df, label, id_col, kinds, n_fit) as dataset:
        predictor = dataset.fit(candidates)
    features_df = predictor.featurizer.transform(holdout_df)
    scored_df, predictions = predictor.apply_models(
        features_df, [GLOBAL_MEAN, *candidates]
    )
    errors_df = scored_df.select(
        *((p - column(label)).alias(n) for n, p in predictions.items())
    )
    scores = errors_df.agg(
        *(root_mean_square(column(name)) for name in predictions)
    ).first()
    return TrialResult(n_fit, n_held_out, dict(zip(predictions, scores)))


def out_of_fold_predictions(
    df: DataFrame,
    label: str,
    id_col: str,
    fold_col: str,
    kinds: Mapping[str, str],
    candidates: Mapping[str, Estimator],
) -> DataFrame:
    """Predict each training row with models fitted on the other folds.

    Rows with a null ``fold_col`` are excluded from training and get the mean prediction across
    folds. Returns ``id_col``, ``fold_col``, ``label`` and ``<candidate>_prediction``. If only one
    fold has rows, its predictions are in-sample and a warning is issued.
    """
    fold_sizes = dict(df.dropna(subset=fold_col).groupBy(fold_col).count().collect())
    if not fold_sizes:
        raise NoTrainingRowsError(f"No row has a {fold_col}")
    if len(fold_sizes) == 1:
        warnings.warn(
            "Only one fold has rows, so their predictions are in-sample", stacklevel=2
        )

    def predict_fold(fold_id: int) -> DataFrame:
        train_folds = [fold for fold in fold_sizes if fold != fold_id] or [fold_id]
        train_df = df.filter(col(fold_col).isin(train_folds))
        with training_set(
            train_df, label, id_col, kinds, sum(map(fold_sizes.get, train_folds))
        ) as dataset:
            predictor = dataset.fit(candidates)
        holdout_df = predictor.featurizer.transform(
            df.filter(nvl(fold_col, lit(fold_id)) == fold_id)
        )
        scored_df, predictions = predictor.apply_models(holdout_df, candidates)
        prediction_cols = (
            prediction.alias(name) for name, prediction in predictions.items()
        )
        return materialize(scored_df.select(id_col, fold_col, label, *prediction_cols))

    return (
        union_all(map_concurrently(df.sparkSession, predict_fold, sorted(fold_sizes)))
        .groupBy(id_col, fold_col, label)
        .agg(*(avg(name).alias(f"{name}_prediction") for name in candidates))
    )


def stack_prediction_pair(
    predictions_df: DataFrame,
    first_col: str,
    second_col: str,
    label: str,
    fold_col: str,
) -> DataFrame:
    """Add ``stacked_prediction``, a convex combination of two prediction columns.

    The weight is fitted by least squares on the rows with a non-null ``fold_col``.
    """
    diff = when(col(fold_col).isNotNull(), col(first_col) - col(second_col))
    materialized_df, metrics = materialize_with_metrics(
        predictions_df,
        share=try_divide(
            F.sum(diff * (col(label) - col(second_col))), F.sum(diff * diff)
        ),
    )
    weight = 0.5 if metrics["share"] is None else min(max(metrics["share"], 0.0), 1.0)
    stacked_prediction = col(first_col) * weight + col(second_col) * (1 - weight)
    return materialized_df.withColumn("stacked_prediction", stacked_prediction)
