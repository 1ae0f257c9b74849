"""Target encoding (mean label per level) for categorical columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    format_string,
    get,
    lit,
    posexplode,
    var_pop,
    when,
    xxhash64,
)

from tablewright.functions.draws import uniform_draw
from tablewright.ml.inputs import steady
from tablewright.operators.columns import column, with_column_no_pushdown
from tablewright.operators.joins import MaterializedTable, lookup_join
from tablewright.runtime import materialize_with_metrics

_N_FOLDS = 5
_BYTES_PER_LEVEL = 32 + 16 * (_N_FOLDS + 3)
_MIN_PRIOR_WEIGHT = 1e-6
_MAX_PRIOR_WEIGHT = 1e4


@dataclass(frozen=True)
class TargetEncodedColumn:
    """A column's index in the encoding table and the prior weight of the global mean, in rows."""

    place: int
    n_levels: int
    prior_rows: float
    low: float
    high: float


@dataclass(frozen=True)
class TargetEncoder:
    """Out-of-fold target encoder backed by a distributed table with one row per column and level.

    The ``rows`` and ``means`` arrays hold statistics over all training rows, followed by one entry
    per fold that excludes that fold. Each training row uses its out-of-fold entry; otherwise a
    rare level would leak the row's label to the models.
    """

    columns: dict[str, TargetEncodedColumn]
    table: DataFrame | None

    @classmethod
    def fit(
        cls, typed_df: DataFrame, label: str, names: Sequence[str], id_col: str
    ) -> TargetEncoder:
        if not names:
            return cls({}, None)
        hashes = posexplode(array(*map(_level_hash, names))).alias("place", "hash")
        oof_labels = [when(col("fold") != i, col("y")) for i in range(_N_FOLDS + 1)]
        # As in ``steady``, round off the digits that depend on summation order.
        means = (format_string("%.10e", avg(y)).try_cast("double") for y in oof_labels)
        y = column(label).cast("double").alias("y")
        fold = _fold(id_col).alias("fold")
        level_stats_df = (
            typed_df.select(y, fold, hashes)
            .groupBy("place", "hash")
            .agg(
                array(*map(count, oof_labels)).alias("rows"),
                array(*means).alias("means"),
                var_pop("y").alias("variance"),
            )
        )
        table, metrics = materialize_with_metrics(
            level_stats_df,
            **{f"of_{i}": _anova_aggregates(i) for i in range(len(names))},
        )
        column_stats = {name: (i, metrics[f"of_{i}"]) for i, name in enumerate(names)}
        encoded_columns = {
            name: _estimate_column_prior(i, *stats)
            for name, (i, stats) in column_stats.items()
            if stats[0] > 1
        }
        return cls(encoded_columns, table.drop("variance") if encoded_columns else None)

    def attach(self, typed_df: DataFrame, fitted_id: str | None) -> DataFrame:
        """Join the columns read by ``rows`` and ``mean``. Only small lookups are broadcast."""
        if not self.columns:
            return typed_df
        keys = array(_fold(fitted_id), *map(_level_hash, self.columns))
        hashes = {f"_hash_{i}": get("_keys", i + 1) for i in range(len(self.columns))}
        joined_df = base_df = with_column_no_pushdown(
            typed_df, "_keys", keys
        ).withColumns(hashes)
        fold_stats = {}
        for join_key, encoding in zip(hashes, self.columns.values()):
            array_cols = f"_rows_{encoding.place}", f"_mean_{encoding.place}"
            lookup_df = self.table.filter(col("place") == encoding.place).select(
                "hash", "rows", "means"
            )
            size = encoding.n_levels, encoding.n_levels * _BYTES_PER_LEVEL
            joined_df = lookup_join(
                joined_df,
                MaterializedTable(lookup_df.toDF(join_key, *array_cols), *size),
                [join_key],
                base=base_df,
            )
            fold_stats |= {
                name: get(name, get("_keys", 0).cast("int")) for name in array_cols
            }
        return joined_df.withColumns(fold_stats)

    def rows(self, name: str) -> Column:
        return col(f"_rows_{self.columns[name].place}")

    def mean(self, name: str) -> Column:
        """Return the mean label for the row's level, or null for an unseen level."""
        return col(f"_mean_{self.columns[name].place}")


def _fold(id_col: str | None) -> Column:
    """Return a training row's 1-based fold number. Fold 0 is used for all other rows."""
    if id_col is None:
        return lit(0).cast("long")
    return floor(uniform_draw("level fold", column(id_col)) * _N_FOLDS) + 1


def _level_hash(name: str) -> Column:
    """Hash the value to a fixed-width join key, treating null as a separate level."""
    return xxhash64(column(name), column(name).isNull())


def _anova_aggregates(column_index: int) -> Column:
    n, mean = (
        when(col("place") == column_index, get(name, 0).cast("double"))
        for name in ("rows", "means")
    )
    totals = map(F.sum, (n, n * n, n * col("variance"), n * mean, n * mean * mean))
    return array(count(n), F.min(mean), F.max(mean), *totals)


def _estimate_column_prior(
    column_index: int, n_levels: float, low: float, high: float, *totals: float
) -> TargetEncodedColumn:
    """Estimate the prior weight as within-level over between-level variance (one-way ANOVA)."""
    n_rows, sum_n_squared, ss_within, sum_means, sum_means_squared = totals
    var_within = ss_within / max(n_rows - n_levels, 1)
    ss_between = sum_means_squared - sum_means * sum_means / n_rows
    var_between = (ss_between - var_within * (n_levels - 1)) / (
        n_rows - sum_n_squared / n_rows
    )
    prior_weight = (
        var_within / var_between
        if var_between * _MAX_PRIOR_WEIGHT > var_within
        else _MAX_PRIOR_WEIGHT
    )
    return TargetEncodedColumn(
        column_index,
        int(n_levels),
        steady(max(prior_weight, _MIN_PRIOR_WEIGHT), 3),
        low,
        high,
    )
