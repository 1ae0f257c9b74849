"""Featurize text of any length into a fixed-size vector for a linear classifier.

A *profile* is a vector of a few hundred features, each quantized to one byte. Most are square
roots of the relative frequencies of hashed word and character n-grams, so the distance between
two profiles corresponds to the Hellinger distance between their n-gram distributions. The rest
one-hot encode binned text statistics that a bag of n-grams cannot capture, such as repetition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tablewright.llm.words import (
    WORDS_AND_PUNCTUATION,
    Words,
    binary_array,
    hashes_to_buckets,
    count_bytes,
    concat_bytes,
    map_texts,
    window_hashes,
    window_starts,
)

# Bin edges for each text statistic. Each value is the inclusive lower bound of the next bin.
TEXT_STAT_THRESHOLDS = {
    "symbols_per_word": (0.01, 0.05, 0.2, 0.6),
    "exclamations_per_word": (0.02, 0.1, 0.4),
    "capitals_per_character": (0.002, 0.1, 0.25, 0.5),
    "digits_per_character": (0.03, 0.15),
    "letterless_word_share": (0.03, 0.12, 0.3),
    "repeated_word_share": (0.1, 0.3, 0.5, 0.75),
    "doubled_word_share": (0.05, 0.15, 0.4),
    "characters_per_word": (3, 7, 12),
    "words": (1, 20, 100),
}
# Number of hash bucket bits per n-gram size. Character n-grams are computed over UTF-8 bytes.
WORD_BITS = {1: 7, 2: 6}
CHARACTER_BITS = {1: 7, 2: 7, 3: 6}

_BIN_OFFSETS = np.cumsum(
    [0, *(len(edges) + 1 for edges in TEXT_STAT_THRESHOLDS.values())]
)
_N_BUCKETS = sum(1 << bits for bits in (*WORD_BITS.values(), *CHARACTER_BITS.values()))
N_FEATURES = int(_BIN_OFFSETS[-1]) + _N_BUCKETS

_SYMBOLS = b"#$%&*+<=>@\\^_`{|}~"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def text_profile(text: Column | str) -> Column:
    """Encode the full text as ``N_FEATURES`` bytes. Null or empty text sets only the lowest bins."""
    return map_texts(text, profiles_of, "binary")


def profiles_of(texts: pa.Array) -> pa.LargeBinaryArray:
    features = [_bin_text_stats(texts)]
    for counts in (*_count_word_ngrams(texts), *_count_character_ngrams(texts)):
        features.append(
            np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        )
    quantized = np.rint(np.hstack(features) * 255).astype(np.uint8)
    return binary_array(quantized.ravel(), np.arange(len(texts) + 1) * N_FEATURES)


def decode_profiles(profiles: pa.Array) -> np.ndarray:
    """Decode profiles into a feature matrix with one row per profile and values in [0, 1]."""
    return (
        np.frombuffer(concat_bytes(profiles)[0], np.uint8).reshape(-1, N_FEATURES) / 255
    )


def _count_word_ngrams(texts: pa.Array) -> list[np.ndarray]:
    tokens = Words.of(texts, WORDS_AND_PUNCTUATION)
    hashes = tokens.hashes()
    text_indices = tokens.owners()
    counts = []
    for size, bits in WORD_BITS.items():
        starts = window_starts(text_indices, size)
        keys = text_indices[starts] << bits | hashes_to_buckets(
            window_hashes(hashes, size)[starts], bits
        )
        counts.append(
            np.bincount(keys, minlength=len(texts) << bits).reshape(len(texts), -1)
        )
    return counts


def _count_character_ngrams(texts: pa.Array) -> list[np.ndarray]:
    raw, offsets = concat_bytes(texts)
    # Read a sliding four-byte window at every offset as a uint32.
    windows = np.ndarray(len(raw), "<u4", raw + bytes(4), strides=1).copy()
    counts = []
    for size, bits in CHARACTER_BITS.items():
        buckets = (
            windows & np.uint32(256**size - 1)
        ) * _HASH_MULTIPLIER >> np.uint32(32 - bits)
        spans = zip(offsets[:-1], np.maximum(offsets[1:] - size + 1, 0))
        counts.append(
            np.array([np.bincount(buckets[a:b], minlength=1 << bits) for a, b in spans])
        )
    return counts


def _bin_text_stats(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    vocabulary = words.vocabulary.cast(pa.large_string())

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.per_text(vocab_values.to_numpy(zero_copy_only=False)[words.ids])

    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(sum_per_text(pc.utf8_length(vocabulary)), 1)
    n_symbols, n_exclamations, n_digits = count_bytes(
        texts, _SYMBOLS, b"!?", b"0123456789"
    )
    repeats_previous = np.diff(words.owners() << 32 | words.ids, prepend=-1) == 0
    has_no_letters = pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
    stats = {
        "symbols_per_word": n_symbols / n_words,
        "exclamations_per_word": n_exclamations / n_words,
        "capitals_per_character": sum_per_text(
            pc.count_substring_regex(vocabulary, r"\p{Lu}")
        )
        / n_chars,
        "digits_per_character": n_digits / n_chars,
        "letterless_word_share": sum_per_text(has_no_letters) / n_words,
        "repeated_word_share": words.per_text(words.in_repeated_windows(3)) / n_words,
        "doubled_word_share": words.per_text(repeats_previous) / n_words,
        "characters_per_word": n_chars / n_words,
        "words": words.counts,
    }
    bins = [
        np.searchsorted(edges, stats[name], "right")
        for name, edges in TEXT_STAT_THRESHOLDS.items()
    ]
    one_hot = np.zeros((len(texts), _BIN_OFFSETS[-1]))
    np.put_along_axis(one_hot, np.transpose(bins) + _BIN_OFFSETS[:-1], 1, axis=1)
    return one_hot
