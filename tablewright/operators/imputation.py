"""Impute, clip and scale numeric features using training set statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_pop, when

from tablewright.functions.parsing import finite_or_null
from tablewright.operators.columns import column, explode_variants, unpivot_columns
from tablewright.operators.joins import lookup_join
from tablewright.operators.ranking import summarize_values
from tablewright.runtime import materialize


def compute_medians(train_df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's exact lower median, or 0 if it has no values."""
    medians_df = _lower_medians(unpivot_columns(train_df, columns), ["column_name"])
    return dict.fromkeys(columns, 0.0) | dict(
        medians_df.select("column_name", "median").collect()
    )


def impute_numeric(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace nulls with each column's fill value and flag them in ``<column>_missing``."""
    flagged_df = df.withColumns(
        {f"{name}_missing": column(name).isNull() for name in fill_values}
    )
    return flagged_df.withColumns(
        {c: coalesce(column(c), lit(v)) for c, v in fill_values.items()}
    )


def compute_percentile_bounds(
    train_df: DataFrame, columns: Sequence[str], low: float, high: float
) -> dict[str, tuple[float, float]]:
    """Return the exact ``low`` and ``high`` quantiles of each column that has values."""
    summary_df = summarize_values(
        unpivot_columns(train_df, columns), ["column_name"], {"low": low, "high": high}
    )
    rows = summary_df.select("column_name", "low", "high").collect()
    return {row.column_name: (row.low, row.high) for row in rows}


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def clip_columns(df: DataFrame, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns(
        {name: clip(column(name), *limits) for name, limits in bounds.items()}
    )


def standard_scores(train_df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Build a z-score expression per column from its training mean and population stddev.

    Null values score 0, as does a column that is constant in training or whose variance overflows.
    """
    moments_df = (
        unpivot_columns(train_df, columns)
        .groupBy("column_name")
        .agg(
            avg("value").alias("mean"),
            finite_or_null(stddev_pop("value")).alias("deviation"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
        .filter(col("varies") & (col("deviation") > 0))
    )
    zero = lit(0.0)
    return dict.fromkeys(columns, zero) | {
        row.column_name: coalesce(
            (column(row.column_name) - row.mean) / row.deviation, zero
        )
        for row in moments_df.collect()
    }


@dataclass(frozen=True)
class PeerGroup:
    """A grouping by the string columns ``keys``; usable with at least ``min_rows`` values."""

    name: str
    keys: tuple[str, ...]
    min_rows: int


def impute_from_peers(
    df: DataFrame, train_df: DataFrame, col_name: str, groups: Sequence[PeerGroup]
) -> DataFrame:
    """Fill a column's nulls with the training median of the first peer group with enough values.

    ``fill_source`` is ``own``, the name of that group, or ``none``. Null keys never match.
    """
    keys = list(dict.fromkeys(key for group in groups for key in group.keys))
    grouping_sets = {
        group.name: {
            f"_{key}": col(key) if key in group.keys else lit("") for key in keys
        }
        for group in groups
    }
    exploded_df = explode_variants(
        train_df.withColumn("value", col(col_name)), "_group", **grouping_sets
    )
    group_cols = ["_group", *(f"_{key}" for key in keys)]
    medians_df = materialize(_lower_medians(exploded_df, group_cols))

    joined_df = df
    fill_source = when(col(col_name).isNotNull(), "own")
    fill_cols = [f"_fill_{group.name}" for group in groups]
    for group, fill_col in zip(groups, fill_cols):
        eligible_df = medians_df.filter(
            (col("_group") == group.name) & (col("n") >= group.min_rows)
        )
        lookup_df = eligible_df.select(*(f"_{k}" for k in group.keys), "median").toDF(
            *group.keys, fill_col
        )
        if group.keys:
            joined_df = lookup_join(joined_df, lookup_df, group.keys, base=df)
        else:
            joined_df = joined_df.withColumn(fill_col, lookup_df.scalar())
        fill_source = fill_source.when(col(fill_col).isNotNull(), group.name)
    updates = {
        col_name: coalesce(col_name, *fill_cols),
        "fill_source": fill_source.otherwise("none"),
    }
    return joined_df.withColumns(updates).drop(*fill_cols)


def _lower_medians(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    summary_df = summarize_values(df, keys, {"median": 0.5}, interpolate=False)
    return summary_df.select(*keys, "n", "median")
