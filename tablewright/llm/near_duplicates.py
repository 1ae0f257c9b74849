"""Cluster near-duplicate documents with min-max LSH, verifying matches on full shingle sets.

Document pairs are never materialized, and a task compares at most two blocks at a time:

1. Documents with identical shingle sets are deduplicated into one *node*.
2. A node that shares a bucket is grouped under its *hub*, the most central node in any of its
   buckets. A node in an oversized bucket is also grouped under its closest neighbour. Groups are
   hash-partitioned into blocks, with the hub replicated to each, and each block is compared
   exactly. This takes linear time and resolves small clusters and the bulk of large ones.
3. Some buckets still span multiple blocks and components. Nodes that share too few shingles with
   other components to reach the threshold are pruned. Blocks with nodes outside the bucket's main
   component are then compared with its other blocks, so no match within a bucket is missed.
   Each text is fetched once for this comparison, and blocks are joined as packed sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tablewright.llm.components import connected_components, follow
from tablewright.llm.minmax import SKETCH, PackedSets, Similarity
from tablewright.llm.words import (
    map_texts,
    lengths_to_offsets,
    sanitize_text,
    iter_slices,
)
from tablewright.operators.columns import unique_column_name
from tablewright.operators.joins import MaterializedTable, lookup_join, measured
from tablewright.runtime import materialize_as_parquet

# A block holds about ``block_size`` documents, fewer if they have more shingles than this.
_SHINGLES_PER_MEMBERSHIP = 512
_TILES_PER_TASK = 1000
_SHARED = -1
_POSTINGS_SCHEMA = "shingle long, component long, nodes array<long>"


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_size: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and ``kept`` is
    true if that is the row's own id. Texts that are null or have no words never match. Rows with
    duplicate ids are each matched on their own text. ``component_id`` is null only if every id in
    the component is null. Long texts are compared in full, in smaller blocks, and empty input
    returns no rows. Other columns are ignored. ``block_size`` limits the work per task and does
    not affect the result.
    """
    rows = _assign_components(docs, similarity, block_size)
    groups = rows.groupBy("component").agg(
        F.min("doc_id").alias("least"), count("*").alias("n")
    )
    component_id = coalesce("least", "doc_id")
    return lookup_join(rows, groups.filter("n > 1").drop("n"), ["component"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_size: int = 512
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest ``doc_id``, with all columns.

    Null ids sort last. Ties on id are broken by a hash of the text, and any remaining ties
    arbitrarily. Rows whose text is null or has no words are always kept.
    """
    rows = _assign_components(docs, similarity, block_size)
    sort_key = struct(isnull("doc_id"), "doc_id", "identity", "row")
    best_row = F.min(sort_key)["row"].alias("best")
    groups = rows.groupBy("component").agg(best_row, count("*").alias("n"))
    matched = lookup_join(
        rows, groups.filter("n > 1").drop("n"), ["component"], "inner"
    )
    is_best = col("row") == col("best")
    flags = matched.groupBy("identity").agg(
        F.max(is_best).alias("won"), F.max(~is_best).alias("lost")
    )
    duplicates = measured(flags.filter("lost").select("identity", "won"))

    key = unique_column_name("_identity", docs)
    keyed = docs.withColumn(key, _identity())
    result = keyed.join(
        duplicates.join_side.select(col("identity").alias(key)), key, "left_anti"
    )
    if not duplicates.rows.filter("won").isEmpty():
        tied_keys = duplicates.join_side.filter("won").select(
            col("identity").alias(key)
        )
        result = result.union(
            keyed.join(tied_keys, key, "left_semi").dropDuplicates([key])
        )
    return result.drop(key)


def _identity() -> Column:
    """Build a join key for looking up a row's text, even if ids are null or duplicated."""
    return struct(xxhash64("doc_id").alias("of_id"), xxhash64("text").alias("of_text"))


def _assign_components(
    docs: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Return ``row`` (a unique id), ``doc_id``, ``identity``, ``n_shingles`` and ``component``."""
    sketch = map_texts("text", similarity.sketch, SKETCH).alias("sketch")
    sketched = docs.select("doc_id", _identity().alias("identity"), sketch)
    row_id = monotonically_increasing_id().alias("row")
    sketches = materialize_as_parquet(
        sketched.select(row_id, "doc_id", "identity", "sketch.*"), "sketch"
    )

    grouped = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    duplicates = grouped.agg(F.min("row").alias("first"), count("*").alias("n")).filter(
        "n > 1"
    )
    rows = lookup_join(sketches, duplicates.drop("n"), ["fingerprint"])
    rows = rows.withColumn("node", coalesce("first", "row"))
    nodes = rows.filter("row = node").select(
        "node", "identity", "n_shingles", "buckets"
    )

    texts = docs.select(_identity().alias("identity"), "text")
    roots = _ComponentFinder(texts, similarity, block_size).roots(nodes)
    labels = follow(
        rows.select("row", "doc_id", "identity", "n_shingles", "node"), "node", roots
    )
    return measured(labels.withColumnRenamed("node", "component")).rows


class _ComponentFinder:
    """Finds connected components of distinct sets. A *membership* is a node in a shared bucket."""

    def __init__(self, texts: DataFrame, similarity: Similarity, block_size: int):
        self.texts = texts
        self.similarity = similarity
        self.block_size = block_size

    def roots(self, nodes: DataFrame) -> MaterializedTable:
        hub_groups = self._with_blocks(_with_hubs(nodes, self.block_size), ["hub"])
        hubs = hub_groups.select("block", "hub.node", "hub.identity")
        blocks = hub_groups.select("block", "node", "identity").union(hubs).distinct()
        roots = connected_components(self._confirm(blocks))

        primary_assignments = hub_groups.filter("choice = 0").withColumn(
            "component", col("node")
        )
        labelled = follow(primary_assignments, "component", roots)
        unresolved = _filter_unresolved_memberships(
            labelled.withColumn("bucket", explode("buckets"))
        )
        if not unresolved.n_rows:
            return roots
        identities = measured(
            unresolved.rows.select("node", "identity", "component").distinct()
        )
        candidates = self._with_blocks(
            self._within_reach(unresolved.rows, identities), ["hub", "is_main"]
        )
        return connected_components(
            self._link_across_blocks(candidates).union(roots.rows)
        )

    def _with_blocks(self, nodes: DataFrame, keys: list[str]) -> DataFrame:
        """Hash-partition each key's nodes into blocks, sized by node and shingle counts."""
        weight = F.sum(greatest(col("n_shingles") / _SHINGLES_PER_MEMBERSHIP, lit(1)))
        distinct = nodes.select(*keys, "node", "n_shingles").distinct()
        counts = distinct.groupBy(*keys).agg(
            ceil(weight / self.block_size).alias("n_blocks")
        )
        joined = lookup_join(nodes, counts.filter("n_blocks > 1"), keys)
        salt = pmod(xxhash64("node"), coalesce("n_blocks", lit(1)))
        return joined.withColumn("block", xxhash64(*keys, salt)).drop("n_blocks")

    def _within_reach(
        self, memberships: DataFrame, identities: MaterializedTable
    ) -> DataFrame:
        """Prune memberships that cannot match another component in their bucket.

        Jaccard similarity has an upper bound: the intersection excludes shingles exclusive to the
        node's component, and the other set is at least as large as the bucket's smallest set.
        """
        counts = self._own_shingles(identities)
        size = col("n_shingles")
        max_overlap = size - coalesce("count", lit(0))
        min_union = size + greatest("smallest", max_overlap) - max_overlap
        can_match = 100 * max_overlap >= self.similarity.percent * min_union
        return measured(
            memberships.join(measured(counts).join_side, "node", "left").filter(
                can_match
            )
        ).rows

    def _own_shingles(self, identities: MaterializedTable) -> DataFrame:
        """Count each node's shingles that are exclusive to its component among the given nodes."""
        similarity = self.similarity

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_slices(batch["text"]):
                    yield _build_postings(batch[row_slice], similarity)

        joined = self.texts.join(identities.join_side, "identity")
        # Deduplicate so that duplicate rows do not double-count their shingles.
        texts = joined.select(
            "node", "component", sanitize_text("text").alias("text")
        ).distinct()
        postings = materialize_as_parquet(
            texts.mapInArrow(emit_postings, _POSTINGS_SCHEMA), "shingles"
        )
        bounds = F.min("component").alias("low"), F.max("component").alias("high")
        shared = (
            postings.groupBy("shingle")
            .agg(*bounds)
            .filter("low < high")
            .select("shingle")
        )
        exclusive = lookup_join(
            postings.filter(col("component") != _SHARED),
            shared,
            ["shingle"],
            "left_anti",
        )
        return exclusive.select(explode("nodes").alias("node")).groupBy("node").count()

    def _link_across_blocks(self, memberships: DataFrame) -> DataFrame:
        """Compare each pair of blocks sharing a bucket, unless both are in its main component."""
        similarity = self.similarity

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                serialized = [
                    PackedSets.of(
                        nodes.to_numpy(), similarity.shingle_sets(texts)
                    ).to_bytes()
                    for nodes, texts in (
                        block.values.flatten() for block in batch["members"]
                    )
                ]
                yield pa.record_batch({"block": batch["block"], "sets": serialized})

        def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sides = (
                    (PackedSets.from_bytes(v.as_buffer()) for v in c)
                    for c in batch.columns
                )
                nodes, roots = map(
                    np.concatenate, zip(*map(similarity.links_between, *sides))
                )
                yield pa.record_batch({"node": nodes, "root": roots})

        members = self._gather(
            memberships.select("block", "node", "identity").distinct()
        )
        packed = measured(
            members.mapInArrow(serialize_blocks, "block long, sets binary")
        )
        blocks = measured(memberships.select("bucket", "is_main", "block").distinct())
        non_main = blocks.rows.filter("NOT is_main").select(
            "bucket", col("block").alias("other")
        )
        pair = least("block", "other").alias("block"), greatest("block", "other").alias(
            "other"
        )
        pairs = measured(
            lookup_join(non_main, blocks, ["bucket"], "inner").select(*pair).distinct()
        )

        parallelism = memberships.sparkSession.sparkContext.defaultParallelism
        partitioned = pairs.rows.repartition(
            max(pairs.n_rows // _TILES_PER_TASK, parallelism)
        )
        left = (
            lookup_join(partitioned, packed, ["block"], "inner")
            .select("other", "sets")
            .toDF("block", "one")
        )
        right_ids = pairs.rows.select(col("other").alias("block"))
        joined = lookup_join(left, packed, ["block"], "inner", base=right_ids).select(
            "one", "sets"
        )
        return joined.mapInArrow(emit_edges, "node long, root long")

    def _confirm(self, blocks: DataFrame) -> DataFrame:
        """Compare full sets within each block and emit an edge from each node to its local root."""
        similarity = self.similarity

        def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nodes, roots = [], []
                for block in batch["members"]:
                    members, texts = block.values.flatten()
                    root_indices = similarity.components(similarity.shingle_sets(texts))
                    nodes.append(members)
                    roots.append(members.take(root_indices))
                yield pa.record_batch(
                    {"node": pa.concat_arrays(nodes), "root": pa.concat_arrays(roots)}
                )

        return self._gather(blocks).mapInArrow(emit_edges, "node long, root long")

    def _gather(self, blocks: DataFrame) -> DataFrame:
        """Collect the nodes and texts of each ``block`` into a ``members`` array."""
        joined = self.texts.join(measured(blocks).join_side, "identity")
        member = struct("node", sanitize_text("text").alias("text"))
        return joined.groupBy("block").agg(collect_set(member).alias("members"))


def _build_postings(batch: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    """Map each shingle to its component and nodes, or to ``_SHARED`` and no nodes if in several."""
    sets = similarity.shingle_sets(batch["text"])
    shingles = np.concatenate(sets).view(np.int64)
    order = np.argsort(shingles)
    set_ids = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )[order]
    distinct, starts, counts = np.unique(
        shingles[order], return_index=True, return_counts=True
    )
    components = batch["component"].to_numpy()[set_ids]
    is_exclusive = np.minimum.reduceat(components, starts) == np.maximum.reduceat(
        components, starts
    )
    nodes = batch["node"].to_numpy()[set_ids[np.repeat(is_exclusive, counts)]]
    return pa.record_batch(
        {
            "shingle": distinct,
            "component": np.where(is_exclusive, components[starts], _SHARED),
            "nodes": pa.ListArray.from_arrays(
                lengths_to_offsets(counts * is_exclusive), nodes
            ),
        }
    )


def _with_hubs(nodes: DataFrame, skew_threshold: int) -> DataFrame:
    """Return the nodes that share a bucket, with those ``buckets``, ``centrality`` and ``hub``.

    Centrality is the sum of a node's bucket sizes. It is highest for the text most similar to the
    rest of a near-duplicate cluster. That primary hub has ``choice`` 0.

    A bucket with more than ``skew_threshold`` nodes may be caused by boilerplate alone, and
    grouping by its hub would split true duplicates across blocks. Its nodes therefore get a
    secondary hub, from the smallest bucket in which they are not the most central node.
    """
    exploded = nodes.withColumn("bucket", explode("buckets")).drop("buckets")
    shared_buckets = exploded.groupBy("bucket").count().filter("count > 1")
    node_cols = ["node", "identity", "n_shingles"]
    buckets = collect_list("bucket").alias("buckets")
    by_node = lookup_join(exploded, shared_buckets, ["bucket"], "inner").groupBy(
        *node_cols
    )
    scored = measured(by_node.agg(F.sum("count").alias("centrality"), buckets)).rows

    memberships = scored.withColumn("bucket", explode("buckets")).drop("buckets")
    leader = F.max(struct("centrality", "node", "identity")).alias("leader")
    leaders = memberships.groupBy("bucket").agg(leader, count("*").alias("size"))
    grouped = lookup_join(memberships, leaders, ["bucket"], "inner").groupBy(
        *node_cols, "centrality"
    )
    closest = F.min(when(col("leader.node") != col("node"), struct("size", "leader")))
    hubs = array(
        F.max("leader"), when(F.max("size") > skew_threshold, closest["leader"])
    )
    assigned = measured(
        grouped.agg(array_distinct(array_compact(hubs)).alias("hubs"), buckets)
    ).rows
    return assigned.select("*", posexplode("hubs").alias("choice", "hub")).drop("hubs")


def _filter_unresolved_memberships(memberships: DataFrame) -> MaterializedTable:
    """Keep memberships in buckets that span both multiple blocks and multiple components."""
    bucket_stats = memberships.groupBy("bucket").agg(
        (F.min("block") < F.max("block")).alias("spans_blocks"),
        (F.min("component") < F.max("component")).alias("spans_components"),
        F.max(struct("centrality", "component"))["component"].alias("main"),
        F.min("n_shingles").alias("smallest"),
    )
    unresolved = bucket_stats.filter("spans_blocks AND spans_components")
    joined = lookup_join(
        memberships,
        unresolved.select("bucket", "main", "smallest"),
        ["bucket"],
        "inner",
    )
    is_main = (col("component") == col("main")).alias("is_main")
    hub = col("hub.node").alias("hub")
    node_cols = "node", "identity", "n_shingles", "component"
    return measured(joined.select("bucket", "smallest", *node_cols, hub, is_main))
