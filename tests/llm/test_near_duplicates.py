"""Test near-duplicate clustering against an exact all-pairs comparison."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import near_duplicates, queries
from tablewright.llm.components import connected_components
from tablewright.llm.minmax import Similarity
from tablewright.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tablewright.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    read_rows,
    with_conflicting_columns,
    words,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    n_shingles = max(len(tokens) - width + 1, bool(tokens))
    return {tuple(tokens[n : n + width]) for n in range(n_shingles)}


def reference_clusters(rows, similarity):
    shingle_sets = [shingles(text, similarity.words) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    inverted_index = defaultdict(list)
    for a, shingle_set in enumerate(shingle_sets):
        for b, n_shared in Counter(
            b for shingle in shingle_set for b in inverted_index[shingle]
        ).items():
            is_similar = 100 * n_shared >= similarity.percent * (
                len(shingle_set) + len(shingle_sets[b]) - n_shared
            )
            if is_similar and clusters[a] is not clusters[b]:
                clusters[b] |= clusters[a]
                for member in clusters[a].copy():
                    clusters[member] = clusters[b]
        for shingle in shingle_set:
            inverted_index[shingle].append(a)
    min_ids = [
        min({rows[n][0] for n in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return sort_rows(
        (i, len(s), m, i == m) for (i, _), s, m in zip(rows, shingle_sets, min_ids)
    )


def apply_random_edits(template, n_edits, rng, replacements):
    edited = list(template)
    for pos in rng.sample(range(len(edited)), n_edits):
        edited[pos] = rng.choice(replacements)
    return edited


def make_near_duplicate_corpus():
    """Generate many near-threshold variants, a chain of edits, and texts with shared boilerplate."""
    rng, template = random.Random(1), words(100, 1)
    texts = [
        apply_random_edits(template, rng.randint(2, 4), rng, ["the", "of"])
        for _ in range(260)
    ]
    texts += [words(120, 2)] * 60
    for step in range(40):
        texts.append(apply_random_edits(texts[-1], 2, rng, [f"new{step}"]))
    texts += [words(40, 3) + words(rng.randint(1, 14), 100 + n) for n in range(80)]
    return list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_query_matches_reference_clusters(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = [(row["doc_id"], row["text"]) for row in read_rows(path)]
    result = queries.near_duplicate_groups(spark, path).collect()
    assert sort_rows(result) == reference_clusters(rows, Similarity(3, 85))


@pytest.fixture
def block_sizes(monkeypatch):
    """Record the number of nodes per block in each exact-comparison pass."""
    sizes_by_pass = []
    original_gather = near_duplicates._ComponentFinder._gather

    def spy_gather(finder, blocks):
        sizes_by_pass.append([n for _, n in blocks.groupBy("block").count().collect()])
        return original_gather(finder, blocks)

    monkeypatch.setattr(near_duplicates._ComponentFinder, "_gather", spy_gather)
    return sizes_by_pass


@pytest.mark.parametrize("repeats", [1, 3])
def test_skewed_buckets_yield_correct_clusters_with_bounded_blocks(
    spark, block_sizes, repeats
):
    rows = make_near_duplicate_corpus() * repeats
    similarity = Similarity(3, 85)
    result = find_near_duplicates(
        documents(spark, rows), similarity, block_size=24
    ).collect()
    assert sort_rows(result) == reference_clusters(rows, similarity)
    assert len(block_sizes) == 2 and max(map(max, block_sizes)) <= 4 * 24


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark, block_sizes):
    pages = [words(100, 0) + words(20, n) for n in range(1, 151)]
    rows = list(
        enumerate(
            " ".join([*page, suffix]) for page in pages for suffix in ("old", "new")
        )
    )
    similarity = Similarity(3, 85)
    result = find_near_duplicates(
        documents(spark, rows), similarity, block_size=24
    ).collect()
    assert sort_rows(result) == reference_clusters(rows, similarity)
    assert sum(map(sum, block_sizes)) < 3 * len(rows)


def test_templated_pages_have_bounded_replication_across_blocks(spark, block_sizes):
    rng, template = random.Random(2), words(150, 1)
    pages = [
        [
            word if n % 20 != 9 else f"value{rng.randrange(12)}"
            for n, word in enumerate(template)
        ]
        for _ in range(400)
    ]
    rows = list(enumerate(map(" ".join, pages)))
    similarity = Similarity(3, 85)
    result = find_near_duplicates(
        documents(spark, rows), similarity, block_size=24
    ).collect()
    assert sort_rows(result) == reference_clusters(rows, similarity)
    assert 20 < sum(row.kept for row in result) < 380
    assert len(block_sizes) == 2 and sum(block_sizes[1]) <= 2 * len(rows)


def test_cluster_of_long_texts_is_split_into_small_blocks(spark, block_sizes):
    rng, template = random.Random(3), words(40_000, 1)
    rows = [
        (n, " ".join(apply_random_edits(template, 200, rng, [f"new{n}"])))
        for n in range(30)
    ]
    result = find_near_duplicates(documents(spark, rows)).collect()
    assert {row.component_id for row in result} == {0} and max(
        map(max, block_sizes)
    ) < 16


def test_similarity_threshold_is_inclusive(spark):
    tokens_a = [f"w{n}" for n in range(20)]
    tokens_b = [f"v{n}" for n in range(20)]
    rows = enumerate(map(" ".join, [tokens_a, tokens_a[:17], tokens_b, tokens_b[:16]]))
    result = find_near_duplicates(documents(spark, rows), Similarity(1, 85)).sort(
        "doc_id"
    )
    assert [row.component_id for row in result.collect()] == [0, 0, 2, 3]


def test_keeps_one_row_per_cluster_and_preserves_schema(spark, without_broadcasts):
    base_text = " ".join(words(200, 4))
    rows = [
        *EDGE_CASE_ROWS,
        (None, base_text),
        (31, base_text.upper().lower() + " end"),
        (30, base_text),
        (40, "ONE"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [*dict.fromkeys(EDGE_CASE_ROWS), (30, base_text)]
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        expected
    )


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    texts = pa.array(["a b c d", "c d e f"])
    agreements = []
    for seed in range(1500):
        similarity = Similarity(1, 85, seed=seed)
        first, second = similarity.signatures(similarity.shingle_sets(texts))
        agreements.append(first == second)
    minima, maxima = np.split(np.array(agreements), 2, axis=1)
    assert abs(minima.mean() - 1 / 3) < 0.01 and abs(maxima.mean() - 1 / 3) < 0.01
    assert np.mean(agreements, axis=1).var() < 0.9 * (1 / 3) * (2 / 3) / len(
        agreements[0]
    )


@pytest.mark.parametrize("percent", [10, 50, 80, 85, 100])
def test_lsh_banding_bounds_false_negative_rate(percent):
    n_bands, n_rows = Similarity(percent=percent).banding
    assert n_bands % 2 == 0 and (1 - (percent / 100) ** n_rows) ** n_bands <= 1e-6


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((199, n) for n in range(100, 199)), (500, 500)]
    result = connected_components(
        create_local_df(spark, edges, "node long, root long")
    ).rows.collect()
    assert sorted(result) == [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in range(101, 200)
    ]
