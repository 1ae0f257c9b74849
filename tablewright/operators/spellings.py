"""Normalize category spellings so that variants are not mistaken for rare categories."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    lower,
    struct,
    translate,
    when,
)

from tablewright.functions.text import WHITE_SPACE, blank_to_null, trim_space
from tablewright.operators.columns import column, unpivot_columns, unique_column_name
from tablewright.operators.joins import lookup_join, measured
from tablewright.runtime import map_concurrently, materialize


def learn_corrections(
    df: DataFrame,
    columns: Sequence[str],
    rules: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Build a mapping table with ``column_name``, ``raw_value``, ``correction`` and ``n_rows``.

    Values are trimmed, then passed through the column's function in ``rules`` if it has one.
    Spellings that differ only in case and whitespace map to the most frequent one, with ties
    broken by code point order. Blank strings become null. Rows are aggregated by distinct value
    first, so frequent values do not cause skew.
    """
    spelling = trimmed = blank_to_null(trim_space(col("value")))
    for name, rule in (rules or {}).items():
        spelling = when(col("column_name") == name, rule(trimmed)).otherwise(spelling)
    counts_df = materialize(
        unpivot_columns(df, columns)
        .dropna()
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_rows"))
        .withColumn("spelling", spelling)
        .withColumn("meaning", translate(lower("spelling"), WHITE_SPACE, ""))
    )
    category_keys = ["column_name", "meaning"]
    canonical_df = (
        counts_df.groupBy(*category_keys, "spelling")
        .agg(F.sum("n_rows").alias("n"))
        .groupBy(*category_keys)
        .agg(F.min(struct(-col("n"), "spelling"))["spelling"].alias("correction"))
    )
    return (
        counts_df.join(canonical_df, category_keys, "left")
        .filter(~col("value").eqNullSafe(col("correction")))
        .select("column_name", col("value").alias("raw_value"), "correction", "n_rows")
    )


def apply_corrections(
    df: DataFrame, corrections_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply corrections to the given columns and count each row's changes in ``n_changed``."""
    correction_col = unique_column_name("_fix", df)
    count_col = unique_column_name("_n_changed", df)

    def build_lookup(name: str) -> DataFrame:
        lookup_df = corrections_df.filter(col("column_name") == name)
        # Wrap in a struct to distinguish a correction to null from no match in the left join.
        return lookup_df.select(
            col("raw_value").alias(name), struct("correction").alias(correction_col)
        )

    corrected_df = df.withColumn(count_col, lit(0))
    has_correction = isnotnull(correction_col)
    for name, lookup in zip(
        columns, map_concurrently(df.sparkSession, measured, map(build_lookup, columns))
    ):
        value = when(has_correction, col(correction_col)["correction"]).otherwise(
            column(name)
        )
        updates = {name: value, count_col: col(count_col) + has_correction.cast("int")}
        corrected_df = (
            lookup_join(corrected_df, lookup, [name], base=df)
            .withColumns(updates)
            .drop(correction_col)
        )
    output_cols = map(column, df.drop("n_changed").columns)
    return corrected_df.select(*output_cols, col(count_col).alias("n_changed"))
