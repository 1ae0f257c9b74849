"""Impute missing numeric values from a row's other columns using chained ridge regressions.

Each column in turn is regressed on the current values of the others, and the predictions replace
its missing values (van Buuren and Groothuis-Oudshoorn, "mice", 2011, without the random draws).

A naive implementation scans the data once per column per round. However, within a block of
consecutive regressions, rows with the same *missingness pattern* over the block's columns undergo
the same affine map. One aggregation of cross products per pattern is therefore enough to fit every
regression in the block exactly. Blocks grow as long as those products fit in ``MAX_PASS_BYTES``:
the whole chain for 12 columns, and at least nine regressions for 30.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    count_if,
    get,
    lit,
    log10,
    stddev_pop,
    struct,
    when,
)

from tablewright.functions.parsing import finite_or_null
from tablewright.ml.linear import Moments
from tablewright.operators.columns import column, require_columns, unique_column_name
from tablewright.runtime import materialize
from tablewright.sources import folders

MAX_PASS_BYTES = 6 << 20

# One regression: the 1-based target column index and the weights, intercept first.
Step = tuple[int, list[float]]


@dataclass(frozen=True)
class ColumnScale:
    """A column's ``mean`` (None if it has no values) and standard ``deviation`` (0 if constant)."""

    name: str
    is_logged: bool
    mean: float | None = None
    deviation: float = 0.0
    n_missing: int = 0

    def value(self) -> Column:
        """Return the value to model, log-transformed if configured, or null if missing."""
        raw_value = column(self.name).cast("double")
        return finite_or_null(log10(raw_value) if self.is_logged else raw_value)

    def score(self) -> Column:
        """Return the z-score, or null if the value is missing."""
        return (
            (self.value() - self.mean) / self.deviation
            if self.deviation
            else self.value() * 0
        )

    def restored(self, z_score: Column) -> Column:
        value = z_score * self.deviation + lit(self.mean).cast("double")
        return F.pow(10.0, value) if self.is_logged else value


@dataclass(frozen=True)
class ChainedImputer:
    """Fitted imputer holding the column scaling statistics and the ordered regression steps."""

    scales: list[ColumnScale]
    steps: list[Step]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        logged: Collection[str] = (),
        rounds: int = 10,
        penalty: float = 0.01,
        pass_bytes: int = MAX_PASS_BYTES,
    ) -> ChainedImputer:
        """Fit on all rows of ``train_df``, regressing any number of columns in the given order.

        Null, NaN and infinite values are treated as missing and initialized to the mean. Columns
        in ``logged`` are log-transformed, so their non-positive values also count as missing.
        ``pass_bytes`` trades memory for passes over the data and does not change the result.
        """
        require_columns(train_df, columns)
        if not columns or penalty <= 0:
            raise ValueError("A chain needs columns and a positive penalty")
        scales = _fit_scales(
            train_df, [ColumnScale(name, name in logged) for name in columns]
        )
        non_constant = [
            index for index, scale in enumerate(scales, start=1) if scale.deviation
        ]
        incomplete = {index for index in non_constant if scales[index - 1].n_missing}
        max_patterns = max(pass_bytes // (8 * (len(scales) + 1) ** 2), 2)
        blocks = _batch_visits(
            non_constant * rounds, incomplete, max_patterns.bit_length() - 1
        )

        scaled_df = train_df.select(_standardize_columns(scales).alias("scores"))
        steps = []
        scaled_df = materialize(scaled_df) if len(blocks) > 1 else scaled_df
        for block in blocks:
            is_missing, products = _cross_products(
                scaled_df, len(scales), steps, incomplete & set(block)
            )
            for index in block:
                observed = products[~is_missing[:, index]].sum(axis=0)
                weights = _fit_regression(observed / observed[0, 0], index, penalty)
                steps.append((index, weights.tolist()))
                products[is_missing[:, index], index] = (
                    weights @ products[is_missing[:, index]]
                )
                products[is_missing[:, index], :, index] = (
                    products[is_missing[:, index]] @ weights
                )
        return cls(scales, steps)

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute a batch or streaming DataFrame and flag missing values in ``<column>_missing``.

        Observed values are unchanged. A column that was constant in training is filled with that
        constant, and one that was entirely missing is filled with null.
        """
        require_columns(df, [scale.name for scale in self.scales])
        steps = self.steps
        n_columns = len(self.scales)
        imputed_col = unique_column_name("_filled", df)

        @arrow_udf("array<double>")
        def impute(z_scores: pa.Array) -> pa.Array:
            values, _ = _replay_steps(z_scores, n_columns, steps)
            offsets = np.arange(len(values) + 1) * (n_columns + 1)
            return pa.ListArray.from_arrays(offsets, values.ravel())

        output_cols = {}
        for index, scale in enumerate(self.scales, start=1):
            is_missing = scale.value().isNull()
            imputed = scale.restored(get(imputed_col, index))
            output_cols[scale.name] = when(is_missing, imputed).otherwise(
                column(scale.name)
            )
            output_cols[f"{scale.name}_missing"] = is_missing
        return (
            df.withColumn(imputed_col, impute(_standardize_columns(self.scales)))
            .withColumns(output_cols)
            .drop(imputed_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        folders.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChainedImputer:
        state = folders.read_json(spark, path)
        return cls(
            [ColumnScale(**scale) for scale in state["scales"]],
            list(map(tuple, state["steps"])),
        )


def _standardize_columns(scales: Sequence[ColumnScale]) -> Column:
    return array(lit(1.0), *map(ColumnScale.score, scales))


def _fit_scales(
    train_df: DataFrame, unfitted: Sequence[ColumnScale]
) -> list[ColumnScale]:
    def summarize(value: Column) -> Column:
        stddev = when(F.min(value) < F.max(value), finite_or_null(stddev_pop(value)))
        moments = finite_or_null(avg(value)), coalesce(stddev, lit(0.0))
        return struct(*moments, count_if(value.isNull()))

    row = train_df.agg(*(summarize(scale.value()) for scale in unfitted)).first()
    return [
        ColumnScale(scale.name, scale.is_logged, *stats)
        for scale, stats in zip(unfitted, row)
    ]


def _batch_visits(
    visit_order: Sequence[int], incomplete: set[int], max_incomplete: int
) -> list[list[int]]:
    """Split ``visit_order`` into blocks with at most ``max_incomplete`` incomplete columns each."""
    blocks = []
    for index in visit_order:
        if not blocks or len(incomplete & {*blocks[-1], index}) > max_incomplete:
            blocks.append([])
        blocks[-1].append(index)
    return blocks


def _replay_steps(
    z_scores: pa.Array, n_columns: int, steps: Sequence[Step]
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the regression steps and return the imputed rows and the missing-value mask."""
    inputs = (
        z_scores.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_columns + 1)
    )
    is_missing = np.isnan(inputs)
    values = np.where(is_missing, 0.0, inputs)
    missing_rows = list(map(np.flatnonzero, is_missing.T))
    for index, weights in steps:
        # Unlike a matrix product, this keeps floating-point rounding independent of batching.
        values[missing_rows[index], index] = (
            values[missing_rows[index]] * weights
        ).sum(axis=1)
    return values, is_missing


def _cross_products(
    df: DataFrame, n_columns: int, steps: Sequence[Step], indices: Collection[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate rows by their missingness pattern over the columns at ``indices``.

    Return each pattern's missing-column mask and its summed cross products after ``steps``.
    """
    bits = np.zeros(n_columns + 1, np.int64)
    bits[sorted(indices)] = 1 << np.arange(len(indices))
    products = np.zeros((1 << len(indices), len(bits), len(bits)))
    partial_sums = df.mapInArrow(
        partial(_sum_products, steps, bits), "cell long, total double"
    )
    cells, totals = partial_sums.groupBy("cell").sum("total").toArrow().columns
    products.flat[cells.to_numpy()] = totals.to_numpy()
    return (
        np.arange(len(products))[:, None] & bits > 0,
        products + np.triu(products, 1).mT,
    )


def _sum_products(
    steps: Sequence[Step], bits: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    products = np.zeros((bits.sum() + 1, len(bits), len(bits)))
    for batch in batches:
        values, is_missing = _replay_steps(batch["scores"], len(bits) - 1, steps)
        patterns = is_missing @ bits
        order = np.argsort(patterns)
        unique_patterns, starts = np.unique(patterns[order], return_index=True)
        for pattern, group in zip(unique_patterns, np.split(values[order], starts[1:])):
            products[pattern] += group.T @ group
    cells = np.flatnonzero(np.triu(products))
    yield pa.record_batch({"cell": cells, "total": products.flat[cells]})


def _fit_regression(
    gram_matrix: np.ndarray, target_index: int, penalty: float
) -> np.ndarray:
    order = [
        *(i for i in range(1, len(gram_matrix)) if i != target_index),
        target_index,
    ]
    means = gram_matrix[0, order]
    moments = Moments(means, gram_matrix[np.ix_(order, order)] - np.outer(means, means))
    weights = np.zeros(len(gram_matrix))
    weights[order[:-1]] = moments.ridge(penalty)
    weights[0] = moments.intercept(weights[order[:-1]])
    return weights
