"""Tests for Hilbert indexing, shard assignment and the prefix sums used to number rows."""

import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tablewright.llm import queries
from tablewright.llm.ordering import with_prefix_sum
from tablewright.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_bounds,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    read_rows,
    with_conflicting_columns,
)


def assert_balanced_contiguous_shards(rows, n_shards):
    slots_by_shard = defaultdict(list)
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    for row in sorted_rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    points = np.array(list(product(range(1 << bits), repeat=n_axes)))
    index = hilbert_index(list(points.T), bits)
    assert sorted(index) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_query_assigns_all_documents_to_balanced_shards(spark, request, folder):
    path = request.getfixturevalue(folder)
    actual = queries.hilbert_shards(spark, path).collect()
    texts = [(row["doc_id"], (row["text"] or "").encode()) for row in read_rows(path)]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows") for doc_id, text in texts
    ]
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    assert_balanced_contiguous_shards(actual, 40)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_shard_assignments_match_reference_sort(spark, request, folder):
    path = request.getfixturevalue(folder)
    docs = read_rows(path)
    texts = [(doc["text"] or "").encode() for doc in docs]

    def bucket_by_rank(values):
        non_null = [value for value in values if value is not None]
        n_greater = {
            value: sum(other > value for other in non_null) for value in non_null
        }
        midranks = {
            v: len(values) - n_greater[v] - non_null.count(v) / 2 for v in n_greater
        }
        return np.array(
            [int(midranks.get(value, 0) * 256 / len(values)) for value in values]
        )

    axes = [[doc[name] for doc in docs] for name in ("lang", "source")] + [
        list(map(len, texts))
    ]
    curve_indices = hilbert_index(list(map(bucket_by_rank, axes)), 8).tolist()
    ranked = sorted(zip(curve_indices, map(zlib.crc32, texts)))
    splits = np.array_split(np.arange(len(ranked)), 40)
    positions = [
        (shard, slot)
        for shard, split in enumerate(splits)
        for slot in range(len(split))
    ]
    df = queries.hilbert_shards(spark, path).select(
        "shard", "slot", "curve_index", "text_crc32"
    )
    assert sorted(df.collect()) == [
        (*position, *row) for position, row in zip(positions, ranked)
    ]


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id doc_id", "exp(id % 64) x", "format_string('%02d', id div 64) y"
    )
    write_shards(
        assign_shards(grid_df, ["x", "y"], 64, bits=6), str(tmp_path / "shards")
    )
    sharded_df = spark.read.parquet(str(tmp_path / "shards"))
    bounds = shard_bounds(sharded_df, ["x", "y"]).collect()
    assert [shard.n_rows for shard in bounds] == [64] * 64
    assert sum(shard.low.x <= 20 <= shard.high.x for shard in bounds) == 8
    assert sum(shard.low.y <= "41" <= shard.high.y for shard in bounds) == 8


def test_sharding_preserves_columns_of_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS[:-1] * 3))
    actual = assign_shards(docs, ["text", "doc_id", "a.b"], 4, bits=3).collect()
    assert_balanced_contiguous_shards(actual, 4)
    assert sort_rows(row[:2] for row in actual) == sort_rows(EDGE_CASE_ROWS[:-1] * 3)
    assert {(row._rank, row._origin, row.weight, row.value) for row in actual} == {
        ("mine",) * 4
    }


def test_prefix_sum_spreads_identical_keys_across_partitions(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    try:
        skewed_df = spark.range(0, 4000, 1, 16).select((col("id") * 0).alias("key"))
        result_df, total = with_prefix_sum(skewed_df, [col("key")], lit(2), "before")
        rows = result_df.select("before", spark_partition_id()).collect()
    finally:
        spark.conf.unset(conf_key)
    assert total == 8000 and sorted(offset for offset, _ in rows) == list(
        range(0, 8000, 2)
    )
    assert len({part_id for _, part_id in rows}) >= min(
        4, spark.sparkContext.defaultParallelism
    )
