"""Exact distribution statistics: histograms, per-group outliers, drift and correlation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    floor,
    get,
    lit,
    log10,
    posexplode,
    sequence,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from tablewright.functions.parsing import finite_or_null
from tablewright.operators.columns import (
    column,
    nan_as_null,
    select_columns,
    unpivot_columns,
)
from tablewright.operators.joins import lookup_join
from tablewright.operators.profiling import fill_missing_report_rows
from tablewright.operators.ranking import add_running_totals, summarize_values
from tablewright.runtime import (
    map_concurrently,
    materialize,
    materialize_with_metrics,
    run_concurrently,
    create_local_df,
)

ColumnPair = tuple[str, str]

# Prevents floating-point error from flagging values on an IQR fence as outliers.
_FENCE_TOLERANCE = 1e-6
_CORRELATION_TOLERANCE = 1e-12


def log_histogram(
    df: DataFrame, col_name: str, bins_per_decade: int, *extra_aggs: Column
) -> DataFrame:
    """Count a column's positive values in logarithmic bins with inclusive lower bounds.

    Returns ``bin_no``, ``n``, the ``extra_aggs`` columns, ``row_share`` and ``cumulative_share``.
    """
    bins = (
        df.filter(column(col_name) > 0)
        .groupBy(
            floor(log10(column(col_name)) * bins_per_decade).cast("int").alias("bin_no")
        )
        .agg(count("*").alias("n"), *extra_aggs)
    )
    # An unpartitioned window is safe: doubles span about 630 decades, which bounds the bin count.
    window = Window.orderBy("bin_no")
    total = F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return bins.withColumns(
        {
            "row_share": col("n") / total,
            "cumulative_share": F.sum("n").over(window) / total,
        }
    )


def find_iqr_outliers(
    df: DataFrame,
    keys: Sequence[str],
    col_name: str,
    min_rows: int,
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Return the rows more than ``iqr_multiplier`` IQRs below their group's Q1 or above its Q3.

    Adds ``n_group``, ``q1``, ``q3`` and ``side``. Groups smaller than ``min_rows`` are skipped.
    """
    value = col(col_name)
    q1 = col("q1")
    q3 = col("q3")
    quartiles = (
        summarize_values(df.withColumn("value", value), keys, {"q1": 0.25, "q3": 0.75})
        .filter(col("n") >= min_rows)
        .select(*keys, col("n").alias("n_group"), "q1", "q3")
    )
    margin = (q3 - q1) * iqr_multiplier + _FENCE_TOLERANCE
    side = when(q1 - value > margin, "low").when(value - q3 > margin, "high")
    return (
        lookup_join(df, quartiles, keys, "inner")
        .withColumn("side", side)
        .dropna(subset="side")
    )


def compute_distribution_drift(
    df: DataFrame, col_names: Sequence[str], is_train: Column
) -> DataFrame:
    """Compare each column's distribution between the train and test rows.

    ``max_gap`` is the exact Kolmogorov-Smirnov distance between the non-null values.
    """
    in_train = col("_train")
    in_test = ~col("_train")
    value_counts, cell_counts = materialize_with_metrics(
        unpivot_columns(df.withColumn("_train", is_train), col_names, keep=["_train"])
        .groupBy("column_name", "value")
        .agg(count_if(in_train).alias("train"), count_if(in_test).alias("test")),
        train=F.sum("train"),
        test=F.sum("test"),
    )

    def empirical_cdf(split: str) -> Column:
        return try_divide(col(f"{split}_below") + col(split), f"{split}_total")

    def missing_rate(split: str) -> Column:
        n_rows = lit((cell_counts[split] or 0) // len(col_names))
        return try_divide(n_rows - col(f"n_{split}"), n_rows).alias(f"missing_{split}")

    drift = (
        add_running_totals(
            value_counts.dropna(subset="value"), ["column_name"], ["train", "test"]
        )
        .groupBy("column_name")
        .agg(
            F.sum("train").alias("n_train"),
            F.sum("test").alias("n_test"),
            F.max(F.abs(empirical_cdf("train") - empirical_cdf("test"))).alias(
                "max_gap"
            ),
        )
    )
    return fill_missing_report_rows(
        drift, col_names, zero=["n_train", "n_test"]
    ).select(
        "column_name",
        "n_train",
        "n_test",
        missing_rate("train"),
        missing_rate("test"),
        "max_gap",
    )


def compute_correlations(df: DataFrame, label_col: str) -> DataFrame:
    """Compute pairwise correlations of numeric columns over the rows where both are non-null.

    ``pearson`` is computed for all pairs and ``spearman`` for pairs that include ``label_col``.
    Both are null if either column is constant.
    """
    spark = df.sparkSession
    max_abs_values = array(*(F.max(F.abs(column(name))) for name in df.columns))
    numeric_df, metrics = materialize_with_metrics(df, extents=max_abs_values)
    # Scaling by a power of two is exact and prevents overflow when large values are squared.
    scales = (
        2.0 ** (math.frexp(max_abs or 1)[1] - 1) for max_abs in metrics["extents"]
    )
    scaled = numeric_df.withColumns(
        {c: column(c) / scale for c, scale in zip(df.columns, scales)}
    )
    pairs = list(combinations(sorted(df.columns), 2))
    pearson, spearman = run_concurrently(
        spark,
        lambda: _pearson(scaled, pairs),
        lambda: _spearman_with_label(numeric_df, label_col),
    )
    rows = [
        (
            *pair,
            *pearson.get(pair, (0, None)),
            spearman.get(pair, spearman.get(pair[::-1])),
        )
        for pair in pairs
    ]
    schema = "column_a string, column_b string, n long, pearson double, spearman double"
    return create_local_df(spark, rows, schema)


def compute_rank_correlations(df: DataFrame) -> dict[ColumnPair, float]:
    """Compute pairwise Spearman correlations over the rows where both columns have a value.

    Ties get their average rank. Pairs with an undefined correlation are omitted.
    """
    col_names = df.columns
    numeric_df = materialize(
        df.withColumns({c: nan_as_null(df, c).cast("double") for c in col_names})
    )

    def correlate_with_remaining(index: int) -> dict[ColumnPair, float | None]:
        return _spearman_with_label(
            select_columns(numeric_df, col_names[index:]), col_names[index]
        )

    results = map_concurrently(
        df.sparkSession, correlate_with_remaining, range(len(col_names) - 1)
    )
    return {
        pair: corr
        for result in results
        for pair, corr in result.items()
        if corr is not None
    }


def group_correlated_columns(df: DataFrame, min_correlation: float) -> list[list[str]]:
    """Group columns transitively by absolute rank correlation of at least ``min_correlation``."""
    group_by_column = {name: frozenset([name]) for name in df.columns}
    for (col_a, col_b), corr in compute_rank_correlations(df).items():
        if abs(corr) >= min_correlation - _CORRELATION_TOLERANCE:
            merged = group_by_column[col_a] | group_by_column[col_b]
            group_by_column |= dict.fromkeys(merged, merged)
    return sorted(map(sorted, set(group_by_column.values())))


def _pearson(
    df: DataFrame, pairs: list[ColumnPair]
) -> dict[ColumnPair, tuple[int, float | None]]:
    # Detect constant columns by min and max, since rounding error can make their variance nonzero.
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    corr_expr = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))

    def get_pair_value(position: int) -> Column:
        col_indices = lit([df.columns.index(pair[position]) for pair in pairs])
        return get("values", get(col_indices, "pair_no"))

    correlations = (
        df.select(array(*map(column, df.columns)).alias("values"))
        .withColumn("pair_no", explode(sequence(lit(0), lit(len(pairs) - 1))))
        .select("pair_no", get_pair_value(0).alias("x"), get_pair_value(1).alias("y"))
        .dropna()
        .groupBy("pair_no")
        .agg(count("*"), when(both_vary, finite_or_null(corr_expr)))
    )
    return {pairs[pair_no]: (n, corr) for pair_no, n, corr in correlations.collect()}


def _spearman_with_label(
    df: DataFrame, label_col: str
) -> dict[ColumnPair, float | None]:
    """Compute each feature's Spearman correlation with the label, using average ranks for ties.

    Each feature has different non-null rows, so the label is ranked separately per feature. A
    single join attaches all label ranks. Feature ranks need no join, since rows with equal values
    can be aggregated before ranking.
    """
    feature_cols = [name for name in df.columns if name != label_col]
    labeled = df.select(
        column(label_col).alias("y"), array(*map(column, feature_cols)).alias("xs")
    )
    labeled = labeled.dropna(subset="y")
    non_null_counts = {
        f"n{index}": count(get("xs", index)) for index in range(len(feature_cols))
    }

    def centered_rank(count_col: str) -> Column:
        return (
            col(f"{count_col}_below") + (col(count_col) - col(f"{count_col}_total")) / 2
        )

    label_counts = materialize(
        labeled.groupBy("y").agg(
            *(n.alias(name) for name, n in non_null_counts.items())
        )
    )
    label_ranks = add_running_totals(
        label_counts, [], list(non_null_counts), "y"
    ).select("y", array(*map(centered_rank, non_null_counts)).alias("y_ranks"))
    y_rank = get("y_ranks", "place")
    x_rank = centered_rank("n")
    value_stats = materialize(
        lookup_join(labeled, label_ranks, ["y"], "inner")
        .select("y_ranks", posexplode("xs").alias("place", "value"))
        .dropna(subset="value")
        .groupBy("place", "value")
        .agg(
            count("*").alias("n"),
            F.sum(y_rank).alias("y"),
            F.sum(y_rank * y_rank).alias("yy"),
        )
    )
    denominator = sqrt(F.sum(col("n") * x_rank * x_rank) * F.sum("yy"))
    correlations = (
        add_running_totals(value_stats, ["place"], ["n"])
        .groupBy("place")
        .agg(try_divide(F.sum(x_rank * col("y")), denominator))
    )
    return {
        (label_col, feature_cols[index]): corr for index, corr in correlations.collect()
    }
