"""Distributed computation of a graph's connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tablewright.operators.joins import MaterializedTable, lookup_join, measured


def connected_components(edges_df: DataFrame) -> MaterializedTable:
    """Map each node to the smallest node in its component, given undirected ``(node, root)`` edges.

    The result has the same columns and omits the component roots themselves. Each iteration hooks
    every node to its smallest neighbor, flattens the resulting trees by pointer doubling and
    contracts them. Every two iterations at least halve the number of nodes that still have edges.
    """
    edges = _canonicalize_edges(edges_df)
    roots = None
    while edges.n_rows:
        parents = _compress_paths(
            measured(edges.rows.groupBy("node").agg(F.min("root").alias("root")))
        )
        roots = (
            measured(follow(roots.rows, "root", parents).union(parents.rows))
            if roots
            else parents
        )
        if parents.n_rows == edges.n_rows:
            break
        edges = _canonicalize_edges(
            follow(follow(edges.rows, "node", parents), "root", parents, edges.rows)
        )
    return roots or edges


def follow(
    df: DataFrame,
    node_col: str,
    roots: MaterializedTable,
    base: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving unmatched nodes unchanged."""
    root_lookup = MaterializedTable(
        roots.rows.toDF(node_col, "_root"), roots.n_rows, roots.n_bytes
    )
    joined = lookup_join(df, root_lookup, [node_col], base=base)
    return joined.withColumn(node_col, coalesce("_root", node_col)).select(df.columns)


def _canonicalize_edges(edges_df: DataFrame) -> MaterializedTable:
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return measured(
        edges_df.filter(col("node") != col("root")).select(*endpoints).distinct()
    )


def _compress_paths(parents: MaterializedTable) -> MaterializedTable:
    while True:
        grandparents = follow(
            parents.rows.withColumn("parent", col("root")), "root", parents
        )
        if grandparents.filter(col("root") != col("parent")).isEmpty():
            return parents
        parents = measured(grandparents.drop("parent"))
