"""Test tokenization, sequence packing and token files against the tokenizers library."""

import json
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm import queries, tokenizing
from tablewright.llm.packing import (
    pack_documents,
    assign_sequences,
    shortest_pack_first,
)
from tablewright.llm.token_files import (
    TokenStore,
    pack_bits,
    unpack_bits,
    write_token_files,
)
from tablewright.llm.tokenizing import Vocabulary, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    read_rows,
    with_conflicting_columns,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
UNICODE_SPACES = [
    chr(code) for code in (0x85, 0xA0, 0x1680, 0x180E, 0x2003, 0x2028, 0x205F, 0x3000)
]
EDGE_CASE_FRAGMENTS = [
    *"aZ9 \n\t\r.,!'#é漢😀Σİ\x1c\x00",
    "  ",
    "'s",
    "'ll",
    chr(0x301),
    "<|endoftext|>",
]


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name, text, end_id):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, end_id]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def decoded(raw):
    return np.frombuffer(raw, "<u4").tolist()


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_fragment_encoding_matches_reference_when_cache_overflows(
    spark, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 4000)
    vocabulary = Vocabulary(spark, tokenizer_path(name), end_id=7)
    text_strategy = st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS + UNICODE_SPACES), max_size=40
    ).map("".join)

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(text_strategy | st.text(), min_size=1, max_size=6))
    def assert_matches_reference(texts):
        actual = vocabulary.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
        assert list(map(decoded, actual)) == [
            reference_token_ids(name, text, 7) for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("name", [WORDS, BYTES])
@pytest.mark.parametrize(
    "letters", ["abestZéЖяΣ漢İ", "ab\u0958"], ids=["whole", "decomposing"]
)
def test_batched_word_encoding_matches_reference(spark, name, letters):
    rng = random.Random(1)
    words = ("".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(3000))
    text = "".join(
        rng.choice([" ", " ", "\n", ", ", "  ", "'s "]) + word for word in words
    )
    actual = Vocabulary(spark, tokenizer_path(name), end_id=7).encode(pa.array([text]))
    assert decoded(actual[0].as_py()) == reference_token_ids(name, text, 7)


def test_encodes_full_text_when_tokenizer_can_merge_across_words(spark, tmp_path):
    config = json.loads(Path(tokenizer_path(BYTES)).read_text())
    config["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    (tmp_path / "other.json").write_text(json.dumps(config))
    path = str(tmp_path / "other.json")
    text = "It is, e.g., 3.5% of it."
    actual = Vocabulary(spark, path, 0).encode(pa.array([text]))
    assert decoded(actual[0].as_py()) == reference_token_ids(path, text, 0)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_packing_patterns_match_worst_fit_decreasing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 24:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    patterns = shortest_pack_first(histogram, 24)
    packs = [Counter(pattern) for pattern, n in patterns for _ in range(n)]
    assert sorted(sum(pack.elements()) for pack in packs) == sorted(pack_sizes)
    assert sum(packs, Counter()) == histogram


def test_packing_plan_size_is_bounded_for_large_counts():
    patterns = shortest_pack_first(
        {length: 10**12 + length**3 for length in range(1, 513)}, 512
    )
    assert len(patterns) <= 3 * 512


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_packs_every_token_exactly_once_without_gaps(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = []
    for row in read_rows(path):
        ids = reference_token_ids(WORDS, row["text"], 1)
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append((row["doc_id"], start, len(piece), crc(piece), len(ids)))
    pieces = queries.packed_pieces(spark, path).collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(expected)

    seq_lens = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lens[piece.sequence_id]
        seq_lens[piece.sequence_id] += piece.length
    assert (
        sorted(seq_lens) == list(range(len(seq_lens)))
        and max(seq_lens.values()) <= 2048
    )
    assert sum(seq_lens.values()) > 0.98 * 2048 * (len(seq_lens) - 1)


def test_packed_sequences_contain_expected_tokens_and_padding(spark):
    rows = [*EDGE_CASE_ROWS[:-1], *((100 + n, "same short text") for n in range(40))]
    docs = with_conflicting_columns(documents(spark, rows))
    vocabulary = Vocabulary(spark, tokenizer_path(WORDS), end_id=1)
    actual = []
    for sequence in pack_documents(docs, vocabulary, capacity=48, pad_id=9).collect():
        ids, n = np.frombuffer(sequence.ids, "<u2").tolist(), sequence.n_tokens
        assert ids[n:] == ([] if n.bit_count() == 1 else [9] * (48 - n))
        actual += [
            (p.doc_id, p.start, ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]
    encoded = [(doc_id, reference_token_ids(WORDS, text, 1)) for doc_id, text in rows]
    expected = [
        (i, pos, ids[pos : pos + 48])
        for i, ids in encoded
        for pos in range(0, len(ids), 48)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_assign_sequences_preserves_columns_and_rejects_oversized_pieces(spark):
    pieces = spark.range(7).selectExpr(
        "0 doc_id", "0 start", "3L length", "id _rank", "id _run"
    )
    assignments = assign_sequences(pieces, capacity=7).collect()
    assert sorted((row.sequence_id, row.offset) for row in assignments) == [
        (n // 2, n % 2 * 3) for n in range(7)
    ]
    assert sorted(row._rank for row in assignments) == list(range(7))
    with pytest.raises(ValueError, match="7 pieces"):
        assign_sequences(pieces, capacity=2)


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_matches_big_integer_arithmetic(width):
    for n in (0, 1, 7, 8, 9, 131):
        ids = np.random.default_rng(n).integers(0, 1 << width, n).astype("<u4")
        bitstream = sum(int(value) << width * index for index, value in enumerate(ids))
        packed = pack_bits(ids, width)
        assert packed == bitstream.to_bytes(-(-n * width // 8), "little")
        assert unpack_bits(packed, width, n).tolist() == ids.tolist()


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_token_files_round_trip_in_doc_id_order(spark, request, folder):
    path = request.getfixturevalue(folder)
    actual = queries.token_file_contents(spark, path).sort("start").collect()
    encoded = [
        (row["doc_id"], reference_token_ids(BYTES, row["text"], 0))
        for row in read_rows(path)
    ]
    assert sort_rows(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in actual
    ) == sort_rows((doc_id, len(ids), crc(ids)) for doc_id, ids in encoded)
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]


def test_token_store_reads_ranges_and_detects_corruption(spark, tmp_path):
    rows = [(n, prose(n, n)) for n in range(40)]
    docs = with_conflicting_columns(documents(spark, rows))
    vocabulary = Vocabulary(spark, tokenizer_path(BYTES), end_id=70_000)
    write_token_files(docs, vocabulary, str(tmp_path), block_ids=50)
    (tmp_path / "00000000-000000-lost-attempt.ids").write_bytes(
        b"left by a task that failed"
    )

    store = TokenStore.open(spark, str(tmp_path))
    ids = [
        token_id
        for _, text in rows
        for token_id in reference_token_ids(BYTES, text, 70_000)
    ]
    assert store.width == 17
    for start, stop in [(0, 0), (0, 1), (49, 51), (50, 100), (333, 1234), (5, 10**9)]:
        assert store.read(start, stop).tolist() == ids[start:stop]
    with pytest.raises(FileExistsError):
        write_token_files(docs, vocabulary, str(tmp_path))

    file = tmp_path / store.files[0]["name"]
    file.write_bytes(b"\xff\xff" + file.read_bytes()[2:])
    assert store.read(50, 60).tolist() == ids[50:60]
    with pytest.raises(ValueError, match="Block 0"):
        store.read(0, 1)


def test_writer_rolls_over_to_new_file_at_size_limit(spark, tmp_path):
    text = "word " * 450_000
    docs = documents(spark, [(n, text) for n in range(3)])
    vocabulary = Vocabulary(spark, tokenizer_path(BYTES), end_id=0)
    store = write_token_files(docs, vocabulary, str(tmp_path), file_ids=9)
    assert [file["start"] for file in store.files] == [0, 450_002, 900_004]
    assert store.read(450_001, 450_003).tolist() == [
        0,
        *reference_token_ids(BYTES, "word", 0)[:1],
    ]
