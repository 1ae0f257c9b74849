"""Test I-Match fingerprints against a non-vectorized reference implementation."""

import math
import random
import re
import struct
from collections import Counter
from statistics import fmean

import pytest
import xxhash

from tablewright.llm.fingerprints import IMatch, signature_similarity
from tablewright.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    with_conflicting_columns,
    words,
)


def hash_terms(text):
    tokens = re.findall(
        r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").replace("İ", "i").lower()
    )
    return {
        int.from_bytes(xxhash.xxh3_64_digest(word.encode()), signed=True)
        for word in tokens
    }


def reference_fingerprints(rows, settings):
    doc_frequencies = Counter(term for _, text in rows for term in hash_terms(text))
    lexicon = {
        term
        for term, n in doc_frequencies.items()
        if n > 1 and settings.min_idf <= math.log(len(rows) / n) <= settings.max_idf
    }

    def compute_signature(terms, subset):
        multiplier = xxhash.xxh64_intdigest(str(subset).encode(), settings.seed) | 1
        sample_rate = 0.5 ** (subset / settings.subsets_per_halving)
        sampled = sorted(
            term for term in terms if term * multiplier % 2**64 < sample_rate * 2**64
        )
        packed = struct.pack(f"<{len(sampled)}q", *sampled)
        return xxhash.xxh32_intdigest(packed) // 2 if sampled else None

    def compute_fingerprint(terms):
        selected = (
            terms & lexicon if len(terms & lexicon) >= settings.min_terms else terms
        )
        return [
            compute_signature(selected, subset) for subset in range(settings.n_subsets)
        ]

    return lexicon, [
        (doc_id, compute_fingerprint(hash_terms(text))) for doc_id, text in rows
    ]


def compute_similarities(spark, lexicon, pairs):
    pairs_df = create_local_df(
        spark, [(n, *p) for n, p in enumerate(pairs)], "n int, a string, b string"
    )
    fingerprints = lexicon.fingerprint(
        lexicon.fingerprint(pairs_df, "a", "a"), "b", "b"
    )
    return [
        value
        for _, value in sorted(
            fingerprints.select("n", signature_similarity("a", "b")).collect()
        )
    ]


@pytest.mark.parametrize("is_joined", [False, True])
def test_lexicon_and_signatures_match_reference(spark, request, is_joined):
    if is_joined:
        request.getfixturevalue("without_broadcasts")
    rows = [
        *EDGE_CASE_ROWS,
        *((n, f"The {prose(n % 90, n)} id{n}") for n in range(100, 400)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    lexicon = IMatch().fit(docs)
    terms, fingerprints = reference_fingerprints(rows, IMatch())
    assert {row.term for row in lexicon.terms.rows.collect()} == terms
    assert lexicon.terms.is_small != is_joined and len(terms) > 1000
    result = lexicon.fingerprint(docs)
    assert result.drop("fingerprint").dtypes == docs.dtypes
    assert sort_rows(result.select("doc_id", "fingerprint").collect()) == sort_rows(
        fingerprints
    )


def test_uses_terms_in_idf_range_and_falls_back_when_too_few(spark):
    texts = [f"the {' '.join(words(30, n))} ref{n}" for n in range(600)]
    lexicon = IMatch().fit(documents(spark, enumerate(texts)))
    variant = ", ".join(words(30, 0)[::-1] * 2).upper() + " ref999"
    pairs = [
        (texts[0], variant),
        ("ref1 the", "the REF1"),
        (None, "?!"),
        ("ref1", "ref2"),
    ]
    assert compute_similarities(spark, lexicon, [*pairs, (None, "the")]) == [
        1,
        1,
        1,
        0,
        0,
    ]


@pytest.mark.parametrize("n_terms", [20, 300, 4000])
def test_similarity_approximates_jaccard_at_any_length(spark, n_terms):
    lexicon = IMatch().fit(documents(spark, []))
    rng = random.Random(n_terms)
    overlap_ratios, pairs = (1, 0.9, 0.75, 0.3, 0), []
    for ratio in overlap_ratios:
        for _ in range(150):
            terms = [
                f"t{rng.getrandbits(40)}"
                for _ in range(2 * n_terms - int(ratio * n_terms))
            ]
            pairs.append((" ".join(terms[:n_terms]), " ".join(terms[-n_terms:])))
    similarities = compute_similarities(spark, lexicon, pairs)
    for i, ratio in enumerate(overlap_ratios):
        jaccard = ratio / (2 - ratio)
        assert jaccard - 0.2 <= fmean(similarities[150 * i :][:150]) <= jaccard


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    empty_df = documents(spark, [])
    assert IMatch().fit(empty_df).fingerprint(empty_df).collect() == []
    with pytest.raises(ValueError, match="out of range"):
        IMatch(min_idf=5, max_idf=4)
