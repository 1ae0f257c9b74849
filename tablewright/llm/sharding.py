"""Shard a table along a Hilbert curve to enable data skipping on any of its dimensions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    count,
    lit,
    struct,
    when,
)

from tablewright.llm.ordering import with_prefix_sum
from tablewright.operators.columns import column, unique_column_name
from tablewright.operators.joins import measured
from tablewright.runtime import map_concurrently


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    bits: int = 8,
    ties: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, splitting the curve into contiguous shards.

    Shard row counts differ by at most 1. Each dimension, of any sortable atomic type, is split at
    exact quantiles of all rows into ``2 ** bits`` buckets, nulls first. Rows with the same curve
    index are ordered by ``ties``, and a hot key or duplicate rows may span shards. With fewer rows
    than shards the trailing shards are empty, as all are for an empty DataFrame. Input columns
    with the three output names are overwritten. Every column is shuffled, so pass only those that
    the shards should contain.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) <= 63:
        raise ValueError(
            "Sharding needs a shard, and from 1 to 63 bits over all dimensions"
        )
    materialized = measured(df).rows
    buckets = map_concurrently(
        df.sparkSession,
        lambda name: _quantile_bucket(materialized, name, bits),
        dimensions,
    )

    def compute_index(*axes: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([axis.to_numpy() for axis in axes], bits))

    indexed = materialized.withColumn(
        "curve_index", arrow_udf(compute_index, "long")(*buckets)
    )
    rank_col = unique_column_name("_rank", materialized)
    sort_keys = [col("curve_index"), *map(column, ties)]
    ranked, n_rows = with_prefix_sum(indexed, sort_keys, lit(1), rank_col)

    # The first ``remainder`` shards each get one extra row.
    base_size, remainder = divmod(n_rows, n_shards)
    in_larger_shard = col(rank_col) < remainder * (base_size + 1)
    position = when(in_larger_shard, col(rank_col)).otherwise(col(rank_col) - remainder)
    shard_size = when(in_larger_shard, base_size + 1).otherwise(base_size)
    shard = call_function("div", position, shard_size).cast("int")
    return ranked.withColumns({"shard": shard, "slot": position % shard_size}).drop(
        rank_col
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new Parquet directory, partitioned by shard.

    Each task already holds contiguous ranges of the curve, so no shuffle is needed, large shards
    are written by multiple tasks, and each file has tight min/max column statistics.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows`` and min/max structs ``low`` and ``high``, used for pruning."""
    low, high = (
        struct(*(agg_fn(column(name)).alias(name) for name in dimensions))
        for agg_fn in (F.min, F.max)
    )
    return sharded.groupBy("shard").agg(
        count("*").alias("n_rows"), low.alias("low"), high.alias("high")
    )


def hilbert_index(axes: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Map grid points to Hilbert indices (Skilling, "Programming the Hilbert curve", 2004)."""
    x = [axis.astype(np.int64) for axis in axes]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in x:
            is_set = (axis >> level) & 1
            swap = (x[0] ^ axis) & low_mask * (1 - is_set)
            axis ^= swap
            x[0] ^= swap | low_mask * is_set
    gray = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            gray = gray << 1 | (axis >> level) & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


def _quantile_bucket(df: DataFrame, col_name: str, bits: int) -> Column:
    """Build an expression that maps each value to the quantile bucket of its midpoint rank."""
    counts = measured(
        df.groupBy(column(col_name).alias("value")).agg(count("*").alias("n"))
    )
    value, n = col("value"), col("n")
    cumulative, n_rows = with_prefix_sum(counts.rows, [value], n, "before")
    bucket = call_function(
        "div", (2 * col("before") + n) * (1 << bits), lit(2 * n_rows or 1)
    )
    lower_bounds = (
        cumulative.filter(value.isNotNull())
        .groupBy(bucket.alias("cell"))
        .agg(F.min(value))
    )
    data_type = df.schema[col_name].dataType
    boundaries = sorted(lower_bounds.collect(), key=lambda row: row.cell)

    def build_search_expr(low: int, high: int) -> Column:
        """Build a binary search for values that reach ``low`` to ``high`` of the boundaries."""
        if low == high:
            return lit(boundaries[low - 1].cell if low else 0)
        middle = (low + high) // 2
        in_upper_half = column(col_name) >= lit(boundaries[middle][1]).cast(data_type)
        return when(in_upper_half, build_search_expr(middle + 1, high)).otherwise(
            build_search_expr(low, middle)
        )

    return build_search_expr(0, len(boundaries))
