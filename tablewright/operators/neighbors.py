"""Exact k-nearest neighbors on one numeric column, without a cross join within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    inline,
    sequence,
    sort_array,
    struct,
)

from tablewright.operators.joins import lookup_join
from tablewright.operators.ranking import add_running_totals, top_k_per_group
from tablewright.runtime import materialize


def nearest_neighbors(
    query_df: DataFrame,
    candidates_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    k: int,
) -> DataFrame:
    """Add ``neighbors``: the ``k`` candidates with matching keys that are nearest on ``value_col``.

    Each neighbor is a struct of ``distance`` and the candidate's other columns, which break ties
    in ascending order. The array is sorted, and is null for a query row without candidates.

    The distinct candidate values in each group are indexed in sorted order, keeping the top ``k``
    candidates per value. Each query then only searches the ``k`` values on either side of it.
    """
    point_cols = [*keys, value_col]
    payload_cols = [name for name in candidates_df.columns if name not in point_cols]
    top_k_df = top_k_per_group(
        candidates_df.dropna(subset=point_cols), point_cols, payload_cols, k, "_rank"
    )
    points_df = (
        top_k_df.select(*point_cols, struct(*payload_cols).alias("_candidate"))
        .unionByName(query_df.select(*point_cols).dropna(), allowMissingColumns=True)
        .groupBy(*point_cols)
        .agg(
            collect_list("_candidate").alias("_candidates"),
            F.max(col("_candidate").isNotNull().cast("int")).alias("_stops"),
            bool_or(col("_candidate").isNull()).alias("_probed"),
        )
    )
    indexed_df = materialize(
        add_running_totals(materialize(points_df), keys, ["_stops"], value_col)
    )

    insertion_index = col("_stops_below")
    candidate_index_df = indexed_df.filter(col("_stops") == 1).select(
        *keys,
        insertion_index.alias("_stop"),
        col(value_col).alias("_at"),
        "_candidates",
    )
    search_range_df = indexed_df.filter("_probed").select(
        *point_cols,
        explode(sequence(insertion_index - k, insertion_index + k - 1)).alias("_stop"),
    )
    neighbor = struct(
        F.abs(col(value_col) - col("_at")).alias("distance"), *payload_cols
    )
    neighbors_df = (
        lookup_join(search_range_df, candidate_index_df, [*keys, "_stop"], "inner")
        .select(*point_cols, "_at", inline("_candidates"))
        .groupBy(*point_cols)
        .agg(F.slice(sort_array(collect_list(neighbor)), 1, k).alias("neighbors"))
    )
    return lookup_join(query_df, neighbors_df, point_cols)
