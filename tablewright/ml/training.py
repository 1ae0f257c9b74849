"""Fit predictors: engineer features, train several models concurrently and ensemble them."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tablewright.functions.parsing import finite_or_null
from tablewright.ml.ensemble import fit_ensemble
from tablewright.ml.features import (
    BASE_PREDICTION_COL,
    LINEAR_FEATURES_COL,
    TREE_FEATURES_COL,
    Featurizer,
    cast_by_kind,
)
from tablewright.ml.kinds import UNUSABLE, infer_kinds
from tablewright.ml.learners import RESIDUAL_COL, SEED, default_learners
from tablewright.ml.predictor import ENSEMBLE, FitSummary, Predictor
from tablewright.operators.columns import column, require_columns, select_columns
from tablewright.operators.sampling import is_held_out
from tablewright.runtime import cached, map_concurrently, materialize, run_concurrently

_MIN_ROWS_PER_TASK = 1_000
_MAX_ROWS_PER_TASK = 500_000
_FITTED_ROWS_PER_CORE = 1_000_000


class NoTrainingRowsError(ValueError):
    """Raised when there are no labelled rows to train on."""


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return the number of models that can be fitted concurrently on ``n_rows`` rows.

    Each tree learner caches its own copy of the data, at several hundred bytes per row. Small fits
    need to run concurrently to keep the cores busy, but large ones would only compete for memory.
    """
    return max(
        spark.sparkContext.defaultParallelism * _FITTED_ROWS_PER_CORE // max(n_rows, 1),
        1,
    )


@dataclass(frozen=True)
class TrainingSet:
    """Materialized feature vectors of the training rows, reusable across any number of fits."""

    label: str
    featurizer: Featurizer
    vectors: DataFrame
    n_rows: int

    def fit(self, learners: Mapping[str, Estimator]) -> Predictor:
        """Fit the learners, concurrently if memory allows, and return an equally weighted ensemble."""

        def timed_fit(name: str) -> tuple[Model, float]:
            model, elapsed = _timed(learners[name].fit, self.vectors)
            return model.setPredictionCol(f"_{name}_output"), elapsed

        spark = self.vectors.sparkSession
        parallelism = max_concurrent_fits(spark, self.n_rows)
        fits = dict(
            zip(learners, map_concurrently(spark, timed_fit, learners, parallelism))
        )
        return Predictor(
            self.label,
            self.featurizer,
            {name: [model] for name, (model, _) in fits.items()},
            {name: 1 / len(fits) for name in fits},
            FitSummary(
                self.n_rows,
                fit_seconds={name: elapsed for name, (_, elapsed) in fits.items()},
            ),
        )


@contextmanager
def training_set(
    rows: DataFrame,
    label: str,
    id_col: str,
    kinds: Mapping[str, str],
    n_rows: int | None = None,
    vector_columns: Sequence[str] = (TREE_FEATURES_COL, LINEAR_FEATURES_COL),
) -> Iterator[TrainingSet]:
    """Fit a featurizer on labelled rows and materialize their vectors in the shared folder.

    Rows are partitioned and sorted by id, and the partition count depends only on the row count.
    This makes sampling in tree learners independent of input order, cluster size and partition
    recomputation. Pass ``n_rows`` if it is known to skip a count, and fewer ``vector_columns`` if
    the learners do not need them all.

    Vectors can take kilobytes per row, so they are written and read row by row. Spark's cache would
    group them into batches of 10,000 and buffer many batches before checking their size.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    if n_rows == 0:
        raise NoTrainingRowsError(f"No row has a usable {label}")
    n_partitions = max(
        math.isqrt(n_rows // _MIN_ROWS_PER_TASK), n_rows // _MAX_ROWS_PER_TASK, 1
    )
    typed_df = cast_by_kind(select_columns(rows, [id_col, label, *kinds]), kinds)
    partitioned_df = typed_df.repartition(
        n_partitions, column(id_col)
    ).sortWithinPartitions(column(id_col))
    with cached(partitioned_df):
        featurizer = Featurizer.fit(partitioned_df, label, id_col, kinds)
        residual = (column(label) - col(BASE_PREDICTION_COL)).alias(RESIDUAL_COL)
        features_df = featurizer.transform(partitioned_df, fitted_id=id_col)
        vectors_df = materialize(features_df.select(*vector_columns, residual))
    yield TrainingSet(label, featurizer, vectors_df, n_rows)


def fit_predictor(
    train: DataFrame,
    label: str,
    id_col: str,
    kinds: Mapping[str, str] | None = None,
    learners: Mapping[str, Estimator] | None = None,
    group_means: Mapping[str, str] | None = None,
    holdout_group: str | None = None,
    holdout_fraction: float = 0.2,
    seed: int = SEED,
    searches: (
        Mapping[str, Callable[[TrainingSet, DataFrame], list[Model]]] | None
    ) = None,
) -> Predictor:
    """Fit several models on a split of ``train`` and choose ensemble weights on the holdout.

    ``kinds`` maps feature columns to their kinds; by default, kinds are inferred for all other
    columns. ``group_means`` adds per-category mean baselines, mapping model name to column. Rows
    that share a ``holdout_group`` value stay in the same split. On the holdout, the ensemble is
    never worse than its best member. ``searches`` adds models whose size is tuned on the holdout,
    mapping model name to a function of the training set and the holdout rows.

    If all groups fall in the same split, a row-level split is used instead. If that also leaves a
    split empty, the learners are weighted equally and no validation metrics are reported.
    """
    require_columns(train, [id_col, label])
    train = train.filter(finite_or_null(column(label)).isNotNull())
    kinds = (
        infer_kinds(train, {label, id_col, holdout_group}) if kinds is None else kinds
    )
    usable_kinds = {name: kind for name, kind in kinds.items() if kind != UNUSABLE}
    learners = default_learners(seed) if learners is None else learners
    group_means, searches = dict(group_means or {}), searches or {}

    splits = [
        is_held_out(id_col, holdout_fraction, group, seed)
        for group in (holdout_group, None)
    ]
    n_train, *holdout_sizes = train.agg(count("*"), *map(count_if, splits)).first()
    usable_splits = [
        (split, n_val)
        for split, n_val in zip(splits, holdout_sizes)
        if 0 < n_val < n_train
    ]
    if not usable_splits:
        with training_set(train, label, id_col, usable_kinds, n_train) as dataset:
            return replace(dataset.fit(learners), group_means=group_means)

    is_validation, n_val = usable_splits[0]
    val_df = train.filter(is_validation)
    with training_set(
        train.filter(~is_validation), label, id_col, usable_kinds, n_train - n_val
    ) as dataset:
        tasks = (
            partial(dataset.fit, learners),
            lambda: materialize(dataset.featurizer.prepared(val_df, label)),
            *(partial(_timed, search, dataset, val_df) for search in searches.values()),
        )
        spark = train.sparkSession
        can_parallelize = max_concurrent_fits(spark, dataset.n_rows) >= len(
            learners
        ) + len(searches)
        predictor, val_features_df, *search_results = run_concurrently(
            spark, *tasks, at_once=len(tasks) if can_parallelize else 1
        )
    models = predictor.models | {
        name: stages for name, (stages, _) in zip(searches, search_results)
    }
    fit_seconds = predictor.summary.fit_seconds | {
        name: elapsed for name, (_, elapsed) in zip(searches, search_results)
    }
    predictor = replace(predictor, models=models, group_means=group_means)

    start_time = time.perf_counter()
    weights, errors = fit_ensemble(
        *predictor.apply_models(val_features_df, predictor.model_names), label
    )
    summary = FitSummary(
        n_train,
        n_val,
        {name: errors.rmse({name: 1}) for name in errors.names}
        | {ENSEMBLE: errors.rmse(weights)},
        fit_seconds | {ENSEMBLE: time.perf_counter() - start_time},
    )
    return replace(predictor, weights=weights, summary=summary)


def _timed(action: Callable, *arguments) -> tuple[Any, float]:
    start_time = time.perf_counter()
    return action(*arguments), time.perf_counter() - start_time
