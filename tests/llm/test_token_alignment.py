"""Test token alignment against a reference that tokenizes full texts and compares byte ranges."""

import hashlib
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablewright.llm import queries
from tablewright.llm.token_alignment import align_tokenizers
from tablewright.llm.token_links import Linker
from tablewright.llm.tokenizing import tokenizer_path
from tablewright.operators.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import settings

TOKENIZER_PATHS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path(
    "piece_bpe_32k.model"
)
# Synthetic fragments that exercise edge cases in both tokenizers.
TEXT_FRAGMENTS = [
    *" \t\r\n\n  .,:;!?#$%&*'\"()-_1é漢😀\x00\x85\xa0 ́",
    *[
        "'s",
        "'ll",
        "the",
        "The",
        "ing",
        "...",
        "2024",
        "<s>",
        "</s>",
        "<|endoftext|>",
        "<0x41>",
    ],
]


@cache
def libraries():
    byte_level = Tokenizer.from_file(TOKENIZER_PATHS[0])
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])


@cache
def tokens_of(text):
    """Return a list of (token ID, start byte, end byte) tuples for each tokenizer."""
    byte_level, sp = libraries()
    if not text:
        return [], []
    encoding = byte_level.encode(f" {text}", add_special_tokens=False)
    b_ids = sp.encode(text)
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp.is_byte(n)
            else piece.replace("▁", " ").encode()
        )
        for n, piece in zip(b_ids, sp.id_to_piece(b_ids))
    ]
    if (
        byte_level.decode(encoding.ids) != f" {text}"
        or b"".join(b_bytes) != f" {text}".encode()
    ):
        return [], []
    return [
        [
            (n, *span)
            for n, span in zip(ids, pairwise(accumulate(map(len, tokens), initial=0)))
        ]
        for ids, tokens in ((encoding.ids, encoding.tokens), (b_ids, b_bytes))
    ]


@cache
def links_of(text):
    tokens_by_byte = (
        [t for t in tokens for _ in range(*t[1:])] for tokens in tokens_of(text)
    )
    return [(a[0], b[0]) for a, b in dict.fromkeys(zip(*tokens_by_byte))]


def groups_of(text):
    a, b = tokens_of(text)
    shared_ends = {end for _, _, end in a} & {end for _, _, end in b}
    sides = (
        "".join(f"{n};" if end in shared_ends else f"{n}," for n, _, end in s)
        for s in (a, b)
    )
    return ";".join(map("|".join, zip(*(side.split(";")[:-1] for side in sides))))


def reference_alignment(rows):
    counts = Counter(link for _, text in rows for link in links_of(text))
    max_counts = Counter()
    for (_, b_id), n in counts.items():
        max_counts[b_id] = max(max_counts[b_id], n)
    metrics = []
    for doc_id, text in rows:
        links, groups = links_of(text), groups_of(text)
        sizes = *map(len, tokens_of(text)), groups.count("|"), len(links)
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        metrics.append((doc_id, *sizes, n_best, sum(map(counts.get, links)), groups))
    return metrics, [(*pair, n, n == max_counts[pair[1]]) for pair, n in counts.items()]


def test_fragment_alignment_matches_full_text_alignment():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(4000)
    ]
    texts += ["a▁b c", "", " ", "x ", ""]
    linker = Linker(*(Path(path).read_bytes() for path in TOKENIZER_PATHS))
    for batch in (texts, texts[::-1], [""], ["▁"]):
        actual = linker.groups(linker.link(pa.array(batch))).cast(pa.string())
        assert actual.to_pylist() == list(map(groups_of, batch))
    assert groups_of("a▁b c") == "" != groups_of("a_b c")


@pytest.mark.parametrize("broadcast_bytes", [32 << 20, 5000, -1])
def test_alignment_counts_duplicates_at_any_broadcast_threshold(spark, broadcast_bytes):
    rows = [
        *EDGE_CASE_ROWS,
        (7, "not▁spelled"),
        *((n, prose(40, 1)) for n in range(100, 400)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    with settings(spark, {BROADCAST_BYTES_SETTING: str(broadcast_bytes)}):
        alignment = align_tokenizers(docs, *TOKENIZER_PATHS)
        actual = alignment.measure(docs, groups=alignment.groups()).collect()
    expected_metrics, expected_pairs = reference_alignment(rows)
    assert sort_rows(actual) == sort_rows(expected_metrics)
    assert sort_rows(alignment.pairs.collect()) == sort_rows(expected_pairs)
    assert alignment.texts.count() == len({text or "" for _, text in rows})


def test_vocabulary_map_normalizes_link_counts_per_token(spark):
    rows = [*EDGE_CASE_ROWS, (7, "the the cat")]
    expected = defaultdict(list)
    for a_id, b_id, n, _ in reference_alignment(rows)[1]:
        expected[b_id].append((-n, a_id))
    actual = (
        align_tokenizers(documents(spark, rows), *TOKENIZER_PATHS)
        .vocabulary_map()
        .collect()
    )
    assert sorted(row.b_id for row in actual) == sorted(expected)
    for row in actual:
        n_links = -sum(neg_count for neg_count, _ in expected[row.b_id])
        shares = [
            (a_id, -neg_count / n_links)
            for neg_count, a_id in sorted(expected[row.b_id])
        ]
        assert (row.n_links, [(src.a_id, src.share) for src in row.sources]) == (
            n_links,
            shares,
        )
    assert [row.sources[0].a_token for row in actual if row.b_token == b" the"] == [
        b" the"
    ]
    assert (
        align_tokenizers(documents(spark, []), *TOKENIZER_PATHS)
        .vocabulary_map()
        .isEmpty()
    )


def test_self_alignment_is_one_to_one(spark):
    docs = documents(spark, [(1, prose(50, 1))])
    (row,) = (
        align_tokenizers(docs, TOKENIZER_PATHS[1], TOKENIZER_PATHS[1])
        .measure(docs)
        .collect()
    )
    assert row.n_a == row.n_b == row.n_groups == row.n_links == row.n_best > 0


def test_query_hashes_alignment_groups_per_document(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir)]
    expected = [
        (*metrics, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *metrics, groups in reference_alignment(rows)[0]
    ]
    assert sort_rows(
        queries.tokenizer_alignment(spark, sample_dir).collect()
    ) == sort_rows(expected)
