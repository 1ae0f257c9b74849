"""Test benchmark matching against the standard dynamic-programming edit distance."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import queries
from tablewright.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    short_items,
)
from tablewright.llm.pieces import PieceIndex, find_best_match, split_normalized_words
from tablewright.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    read_rows,
    with_conflicting_columns,
    words,
)


def reference_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = len(pattern), 0
    for end, symbol in enumerate(text, start=1):
        prev, column = column, [0]
        for n, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev[n] + (pattern_symbol != symbol), prev[n + 1] + 1, column[n] + 1
                )
            )
        best = min(best, (column[-1], end))
    return best


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == reference_match(pattern, text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_finds_all_matches_within_max_edit_distance(spark, block_bytes):
    rng = random.Random(3)
    items = [rng.choices("abcd", k=n) for n in (3, 5, 9, 10, 14, 20, 33, 70)]
    texts = []
    for _ in range(120):
        edited = list(rng.choice(items))
        for _ in range(rng.randint(0, len(edited) // 3)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abx", k=rng.randint(0, 1)
            )
        prefix, suffix = (rng.choices("abcdx", k=rng.choice([0, 25])) for _ in range(2))
        texts.append(prefix + edited + suffix)
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    result = find_contamination(docs, benchmark_df, block_bytes=block_bytes).collect()
    assert len(result) == len(texts)
    for row in result:
        text = texts[row.doc_id]
        scored = [
            (n, len(item), *reference_match(item, text)) for n, item in enumerate(items)
        ]
        assert row.matches == [
            (n, d, size, end) for n, size, d, end in scored if d <= size // 5
        ]


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    items = [(1, "Où est la gare, s'il vous plaît?"), (2, "北京是中国的首都吗")]
    rows = [
        (1, "… «OÙ  EST\nLA GARE — S’IL VOUS PLAÎT»"),
        (2, "问：北京是中国首都吗？"),
        (3, "où est"),
    ]
    result = find_contamination(documents(spark, rows), benchmark(spark, items)).sort(
        "doc_id"
    )
    assert [[m[:2] for m in row.matches] for row in result.collect()] == [
        [(1, 0)],
        [(2, 1)],
        [],
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_drops_only_contaminated_rows(spark, block_bytes):
    long_text_suffix = " ".join(words(60_000, 8)[-30:])
    items = [
        (None, long_text_suffix),
        (1, None),
        (2, "…"),
        (3, prose(80, 5)),
        (3, prose(80, 5)),
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    clean_df = drop_contaminated(docs, benchmark(spark, items), block_bytes=block_bytes)
    assert clean_df.dtypes == docs.dtypes
    expected = [row for row in EDGE_CASE_ROWS[:-1] if row[1] != prose(80, 5)]
    assert sort_rows(row[:2] for row in clean_df.collect()) == sort_rows(expected)
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(EDGE_CASE_ROWS)


def test_short_items_are_reported_without_dropping_rows(spark):
    docs = documents(spark, [(1, "Take a look."), (2, prose(30, 1))])
    items = benchmark(spark, [(1, "A"), (2, prose(8, 1)), (3, None)])
    assert find_contamination(docs, items).filter("size(matches) = 1").count() == 2
    assert [row.doc_id for row in drop_contaminated(docs, items).collect()] == [1]
    assert sorted(row.item_id for row in short_items(items).collect()) == [1, 3]


def test_shared_prompt_yields_few_candidates_and_preserves_matches():
    prompt = words(9, -1)
    items = [prompt + words(25, n) for n in range(4000)]
    index = PieceIndex.of(pa.array(range(4000)), pa.array(map(" ".join, items)), 20)
    texts = pa.array(
        " ".join(words(99, n) + prompt + words(9, 2 * n)) for n in range(5000, 5200)
    )
    assert sum(
        len(hit) for hit, _, _ in index._hits(split_normalized_words(texts).hashes())
    ) < len(texts)
    edited = [
        word if pos < 9 or pos % 4 else "other" for pos, word in enumerate(items[7])
    ]
    assert index.search(pa.array([" ".join(edited)])) == [[(7, 6, 34, 34)]]


@pytest.mark.parametrize("error_percent", [0, 20, 50, 99])
def test_index_finds_all_matches_with_variable_length_pieces(error_percent):
    rng = random.Random(error_percent)
    phrases = [rng.choices("abcdefgh", k=rng.randint(1, 9)) for _ in range(12)]
    items, texts = (
        [sum(rng.choices(phrases, k=n % k), []) for n in range(60)] for k in (4, 9)
    )
    index = PieceIndex.of(
        pa.array(range(60)), pa.array(map(" ".join, items)), error_percent
    )
    for text, matches in zip(texts, index.search(pa.array(map(" ".join, texts)))):
        scored = [
            (n, len(item), *reference_match(item, text))
            for n, item in enumerate(items)
            if item
        ]
        expected = [
            (n, d, size, end)
            for n, size, d, end in scored
            if 100 * d <= size * error_percent
        ]
        assert sorted(matches) == expected


def test_query_flags_all_verbatim_leaks_with_few_extra_matches(spark, sample_dir):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [normalize(row["text"]) for row in read_rows(sample_dir, "benchmark")]
    texts = {row["doc_id"]: normalize(row["text"]) for row in read_rows(sample_dir)}
    leaks = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result = queries.benchmark_leaks(spark, sample_dir).filter("contaminated").collect()
    assert leaks == {row.doc_id for row in result if row.min_distance == 0}
    assert 0 < len(result) <= 1.2 * len(leaks)
