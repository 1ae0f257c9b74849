"""Exact ranks and quantiles for groups of any size.

A window sorts a whole group in one task, and ``percentile`` holds a group's values in one buffer.
To avoid both, values are split into narrow range buckets. Only a group's bucket totals go to a
single task; each bucket is sorted separately, after duplicate values are aggregated into counts.
Oversized buckets, which arise with timestamps or other clustered values, are split further.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    signum,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tablewright.functions.parsing import finite_or_null
from tablewright.operators.columns import column
from tablewright.operators.joins import (
    MaterializedTable,
    null_safe_join,
    lookup_join,
    measured,
)
from tablewright.runtime import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MAX_BAND_ROWS = 200_000

_SPLITS_PER_BUCKET = 1024
_SUMMARY_STAT_COLUMNS = ("mean_value", "stddev_value", "min_value", "max_value")
_BUCKETS_PER_DOUBLING = 1024
_MIN_EXPONENT = -1075
_MAX_EXPONENT = 1024
_OVERFLOW_THRESHOLD = 1e100
_OVERFLOW_SCALE = 2.0**600


def magnitude_bucket(value: Column) -> Column:
    """Return an order-preserving, log-scale bucket id. Buckets have a relative width of 0.07%.

    Doubles have a finite exponent range, so the number of buckets is bounded for any input.
    """
    value = value.cast("double")
    exponent = least(log2(F.abs(value)), lit(_MAX_EXPONENT)) - _MIN_EXPONENT
    return (signum(value) * exponent * _BUCKETS_PER_DOUBLING).try_cast("int")


def with_balanced_buckets(
    df: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Add ``_band``, a bucket id that preserves value order within each group.

    Buckets with more than ``MAX_BAND_ROWS`` rows are repeatedly split into equal-width ranges
    until each is within the limit or has one distinct value. The data is scanned once per pass.
    """
    value = col(value_col).cast("double")
    bucketed_df = df.withColumn("_band", magnitude_bucket(value))
    while True:
        keyed_df = bucketed_df.withColumn("_heavy", struct(*keys, "_band"))
        width = finite_or_null(F.max(value) - F.min(value)).alias("_width")
        aggregates = F.min(value).alias("_low"), width, count("*").alias("n")
        sizes_df = keyed_df.groupBy("_heavy").agg(*aggregates)
        oversized = measured(
            sizes_df.filter(f"n > {MAX_BAND_ROWS} AND _width > 0").drop("n")
        )
        if not oversized.n_rows:
            return bucketed_df
        position = coalesce((value - col("_low")) / col("_width"), lit(0))
        split_index = floor(position * _SPLITS_PER_BUCKET)
        sub_bucket = struct(
            col("_band").alias("whole"), split_index.alias("part")
        ).alias("_band")
        bucketed_df = materialize(
            lookup_join(keyed_df, oversized, ["_heavy"]).select(*df.columns, sub_bucket)
        )


def add_running_totals(
    counts_df: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
    value_col: str = "value",
) -> DataFrame:
    """Add ``<weight>_below``, the sum over the group's smaller values, and ``<weight>_total``.

    ``counts_df`` must have one row per group and non-null numeric value. It is scanned three times.
    """
    bucketed_df = with_balanced_buckets(counts_df, keys, value_col)
    bucket_keys = [*keys, "_band"]

    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*(F.sum(w).alias(w) for w in weights))
        .select(
            *bucket_keys,
            *(_sum_preceding(w, keys, "_band").alias(f"{w}_below") for w in weights),
            *(
                F.sum(w).over(Window.partitionBy(*keys)).alias(f"{w}_total")
                for w in weights
            ),
        )
    )
    running_totals = {
        f"{w}_below": col(f"{w}_below") + _sum_preceding(w, bucket_keys, value_col)
        for w in weights
    }
    return (
        null_safe_join(bucketed_df, offsets_df, bucket_keys)
        .withColumns(running_totals)
        .drop("_band")
    )


def summarize_values(
    values: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    interpolate: bool = True,
) -> DataFrame:
    """Compute exact statistics of ``value`` per group, ignoring rows with a missing key or value.

    Columns: ``n``, ``mean_value``, ``stddev_value`` (sample), ``min_value``, ``max_value`` and
    each named quantile. Quantile ``p`` is at zero-based position ``p * (n - 1)``. Between two
    values it is interpolated linearly, or takes the lower value if ``interpolate`` is false.

    ``values`` is scanned twice: to count rows per bucket, then to sort the few buckets that
    contain a quantile.
    """
    value = col("value")
    bucket_keys = [*keys, "_band"]
    non_null_df = values.select(*keys, "value").dropna()
    positions = {name: (col("n_total") - 1) * p for name, p in quantiles.items()}

    start_rank = col("n_below")
    end_rank = col("n_below") + col("n")
    has_quantile = reduce(
        or_, ((start_rank - 1 < pos) & (pos < end_rank) for pos in positions.values())
    )
    passthrough_cols = ["n_below", "n_total", *_SUMMARY_STAT_COLUMNS]

    def find_quantile_buckets(bucketed_df: DataFrame) -> MaterializedTable:
        summary_df = _summarize_buckets(bucketed_df, keys).filter(has_quantile)
        return measured(summary_df.select(*bucket_keys, *passthrough_cols, "is_heavy"))

    bucketed_df = non_null_df.withColumn("_band", magnitude_bucket(value))
    quantile_buckets = find_quantile_buckets(bucketed_df)
    if quantile_buckets.rows.filter("is_heavy").count():
        bucketed_df = with_balanced_buckets(non_null_df, keys)
        quantile_buckets = find_quantile_buckets(bucketed_df)

    def value_at(position: Column) -> Column:
        return F.max(when(start_rank <= position, value))

    def compute_quantile(position: Column) -> Column:
        low = value_at(position)
        high = value_at(ceil(position))
        return low + (high - low) * F.max(position % 1) if interpolate else low

    return (
        lookup_join(bucketed_df, quantile_buckets, bucket_keys, "inner")
        .groupBy(*bucket_keys, "value")
        .agg(
            count("*").alias("n"),
            *(F.max(name).alias(name) for name in passthrough_cols),
        )
        .withColumn("n_below", start_rank + _sum_preceding("n", bucket_keys, "value"))
        .groupBy(*keys)
        .agg(
            F.max("n_total").alias("n"),
            *(F.max(name).alias(name) for name in _SUMMARY_STAT_COLUMNS),
            *(
                compute_quantile(position).alias(name)
                for name, position in positions.items()
            ),
        )
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark limits each group to ``k`` rows before the shuffle, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), so skewed groups are not a problem.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` values per key, plus any extra aggregates.

    Uses a regular aggregation, so it combines map-side before the shuffle and supports streaming.
    """
    other_cols = [column(name) for name in df.columns if name not in (*keys, *order)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order, *other_cols)).alias("_row"), *aggregates
    )
    return latest_df.select("*", "_row.*").drop("_row")


def _summarize_buckets(bucketed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each bucket's count ``n``, offset ``n_below``, and its group's summary statistics."""
    n = col("n")
    group_window = Window.partitionBy(*keys)
    # Squaring very large values overflows, so scale them down before computing the stddev.
    scaled_value = when(
        F.abs(col("value").cast("double")) > _OVERFLOW_THRESHOLD,
        col("value") / _OVERFLOW_SCALE,
    )
    bucket_stddev = coalesce(
        finite_or_null(stddev_pop("value")), stddev_pop(scaled_value) * _OVERFLOW_SCALE
    )
    max_abs = greatest(col("min_value") * -1.0, "max_value")
    scale = when(max_abs > _OVERFLOW_THRESHOLD, _OVERFLOW_SCALE).otherwise(1.0)
    buckets_df = bucketed_df.groupBy(*keys, "_band").agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        bucket_stddev.alias("deviation"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        ((count("*") > MAX_BAND_ROWS) & (F.min("value") < F.max("value"))).alias(
            "is_heavy"
        ),
    )
    group_stats = {
        "n_below": _sum_preceding("n", keys, "_band"),
        "n_total": F.sum(n).over(group_window),
        "mean_value": F.sum(n * col("mean")).over(group_window)
        / F.sum(n).over(group_window),
        "min_value": F.min("min_value").over(group_window),
        "max_value": F.max("max_value").over(group_window),
    }
    within_dev = col("deviation") / scale
    between_dev = (col("mean") - col("mean_value")) / scale
    sum_squares = F.sum(n * (within_dev * within_dev + between_dev * between_dev)).over(
        group_window
    )
    stddev = sqrt(try_divide(sum_squares, col("n_total") - 1)) * scale
    return buckets_df.withColumns(group_stats).withColumn(
        "stddev_value", finite_or_null(stddev)
    )


def _sum_preceding(
    weight_col: str, partition_cols: Sequence[str], order: str
) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(weight_col).over(preceding_window), lit(0))
