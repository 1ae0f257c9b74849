"""Holdouts, folds and samples that depend only on row keys, never on order or partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, row_number, struct, when

from tablewright.functions.draws import uniform_draw
from tablewright.operators.columns import column
from tablewright.operators.joins import lookup_join
from tablewright.runtime import materialize

_SAMPLING_BUCKETS = 8192


def uniform_by_group(id_col: str, group: str | None = None, seed: int = 42) -> Column:
    """Return a deterministic uniform draw per ``group`` value, or per row id if it has no group."""
    row_draw = uniform_draw(f"row-{seed}", column(id_col))
    if group is None:
        return row_draw
    return when(column(group).isNull(), row_draw).otherwise(
        uniform_draw(seed, column(group))
    )


def is_held_out(
    id_col: str, fraction: float, group: str | None = None, seed: int = 42
) -> Column:
    """Return a holdout flag that is true for each group with probability ``fraction``."""
    return uniform_by_group(id_col, group, seed) < fraction


def fold_number(
    id_col: str, n_folds: int, group: str | None = None, seed: int = 42
) -> Column:
    """Assign a zero-based fold number, keeping all rows of a group in the same fold."""
    return (uniform_by_group(id_col, group, seed) * n_folds).cast("int")


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int = 42
) -> DataFrame:
    """Sample exactly ``ceil(n_stratum / one_in)`` rows from each stratum.

    Adds ``n_stratum`` and ``weight``, the number of rows each sampled row represents. Rows are
    ranked by a uniform draw derived from their id. The draws are bucketed and counted first, so
    only the lowest buckets need to be sorted.
    """
    draw = uniform_draw(f"sample-{seed}", column(id_col))
    sampling_cols = {
        "_stratum": struct(*strata),
        "_draw": draw,
        "_slot": floor(draw * _SAMPLING_BUCKETS),
    }
    bucketed_df = materialize(df).withColumns(sampling_cols)
    bucket_keys = ["_stratum", "_slot"]
    stratum_window = Window.partitionBy("_stratum")
    sample_size = ceil(col("n_stratum") / one_in)
    lowest_buckets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            F.sum("count").over(stratum_window).alias("n_stratum"),
            (F.sum("count").over(stratum_window.orderBy("_slot")) - col("count")).alias(
                "_ahead"
            ),
        )
        .filter(col("_ahead") < sample_size)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_draw", column(id_col))
    )
    return (
        lookup_join(bucketed_df, lowest_buckets_df, bucket_keys, "inner")
        .withColumn("_place", col("_ahead") + rank_in_bucket)
        .filter(col("_place") <= sample_size)
        .withColumn("weight", col("n_stratum") / sample_size)
        .drop(*bucket_keys, "_draw", "_ahead", "_place")
    )
