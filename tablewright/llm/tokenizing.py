"""Encode full texts as token ids using a ``tokenizers`` JSON file.

A small set of words makes up most of a corpus. If the tokenizer is known never to merge across
word boundaries, texts are split at those boundaries, and each worker encodes a fragment once and
caches its ids. The result equals ``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tablewright.llm.words import (
    binary_array,
    concat_bytes,
    map_texts,
    lengths_to_offsets,
    iter_slices,
)

ID_TYPE = np.dtype("<u4")
ENCODE_BYTES = 2 << 20

_MEMO_BYTES = 48 << 20
_LIBRARY_CALL_BYTES = 32 << 10
_WORDS_PER_RUN = 128
# A space or newline, then letters. Excludes dotted capital I, which lowercases to a letter and a mark.
_PLAIN_WORD = r"^[ \n][^\PLİ]+$"
# Representations of space and newline in a byte-level vocabulary.
_SPACE_MARKERS = ("Ġ", "Ċ")

# Pre-tokenizers that always split a word from the whitespace or punctuation that follows it.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_PRE_TOKENIZERS = [
    _BYTE_LEVEL | {"use_regex": True},
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
    },
]
# Normalizers that do not depend on context across those boundaries.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_OPENS_FRAGMENT = _byte_mask(b" \n.,:;!?#$%&*")
_IS_SPACE = _byte_mask(b" \n")
_IS_ALPHANUMERIC = _byte_mask((string.ascii_letters + string.digits).encode())
_IS_VISIBLE_ASCII = _byte_mask(bytes(range(0x21, 0x7F)))
# Second-to-last bytes in the UTF-8 encodings of non-ASCII whitespace.
_MAY_BE_WIDE_SPACE = _byte_mask(b"\xc2\x9a\x80\x81\xa0")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A tokenizer definition, read on the driver and broadcast to the workers."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def ids(self, text: Column | str) -> Column:
        """Encode a text column as little-endian uint32 token ids, followed by ``end_id``."""
        return map_texts(text, self.encode, "binary", ENCODE_BYTES)

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Encode a slice of texts within a task, in the same format as ``ids``."""
        # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _Encoder(worker_state["definition"])
        ids, offsets = worker_state["encoder"].encode(texts)
        # Each slice reallocates the cache arrays, and the pool would otherwise retain the old memory.
        pa.default_memory_pool().release_unused()
        ids_with_eos = np.insert(ids, offsets[1:], self.end_id)
        return binary_array(
            ids_with_eos, (offsets + np.arange(len(offsets))) * ID_TYPE.itemsize
        )


class FragmentCache:
    """Memoizes a function over text fragments in a size-bounded cache."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self.compute = compute
        self.known = pa.array([], pa.large_binary())
        self.answers = compute(self.known)

    def __call__(self, fragments: pa.LargeBinaryArray) -> pa.Array:
        encoded = fragments.dictionary_encode()
        dict_indices = (
            pc.index_in(self.known, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.known) + np.arange(len(misses))
        uncached = encoded.dictionary.take(misses)
        self.known = pa.concat_arrays([self.known, uncached])
        self.answers = pa.concat_arrays([self.answers, self.compute(uncached)])
        results = self.answers.take(cache_indices)
        # Frequent fragments tend to be cached early, so evict the newer half.
        while self.known.nbytes + self.answers.nbytes > _MEMO_BYTES:
            half = len(self.known) // 2
            self.known, self.answers = self.known[:half], self.answers[:half]
        return results.take(encoded.indices)


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded by default for one-core tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def plain_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def id_lists(
    encode: Callable[[list[str]], list[list[int]]], texts: pa.Array
) -> pa.LargeListArray:
    """Tokenize texts in small batches to limit the memory used by intermediate Python lists."""
    lengths, chunks = [], [np.empty(0, ID_TYPE)]
    for part in iter_slices(texts, _LIBRARY_CALL_BYTES):
        ids = encode(
            texts[part].cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        lengths += map(len, ids)
        chunks.append(np.fromiter(chain.from_iterable(ids), ID_TYPE))
    offsets = lengths_to_offsets(np.array(lengths, np.int64))
    return pa.LargeListArray.from_arrays(offsets, np.concatenate(chunks))


class _Encoder:
    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        config = json.loads(definition)
        self.by_library = partial(id_lists, partial(plain_ids, tokenizer))
        self.is_wordwise = is_wordwise(config)

        # Word boundaries are marked by a suffix on the last token or a space prefix on the first.
        vocab = tokenizer.get_vocab()
        suffix = config["model"].get("end_of_word_suffix")
        self.marks_ends = bool(suffix)
        self.is_marked = np.zeros(max(vocab.values()) + 1, bool)
        self.is_marked[list(vocab.values())] = [
            token.endswith(suffix) if suffix else token.startswith(_SPACE_MARKERS)
            for token in vocab
        ]
        self.remembered = FragmentCache(self._encode_fragments)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all token ids and each text's offset into it."""
        if not self.is_wordwise:
            ids = self.by_library(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        raw, offsets = concat_bytes(texts)
        split_offsets = fragment_offsets(np.frombuffer(raw, np.uint8), offsets)
        ids = self.remembered(binary_array(raw, split_offsets))
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)],
        )

    def _encode_fragments(self, fragments: pa.LargeBinaryArray) -> pa.LargeListArray:
        is_word = pc.match_substring_regex(
            fragments.cast(pa.large_string()), _PLAIN_WORD
        )
        word_idx, other_idx = (
            pc.indices_nonzero(mask) for mask in (is_word, pc.invert(is_word))
        )
        encoded = self._encode_words(fragments.take(word_idx)), self.by_library(
            fragments.take(other_idx)
        )
        return pa.concat_arrays(encoded).take(
            pc.sort_indices(pa.concat_arrays([word_idx, other_idx]))
        )

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Encode concatenated runs of plain words to halve the cost, then split at boundary tokens.

        Every word has a boundary token, so the split is exact if their count equals the word count.
        """
        raw, offsets = concat_bytes(words)
        runs = binary_array(raw, np.append(offsets[:-1:_WORDS_PER_RUN], offsets[-1]))
        ids = self.by_library(runs).values
        boundaries = np.flatnonzero(self.is_marked[ids.to_numpy()])
        if len(boundaries) != len(words):
            return self.by_library(words)
        id_offsets = (
            np.append(0, boundaries + 1)
            if self.marks_ends
            else np.append(boundaries, len(ids))
        )
        return pa.LargeListArray.from_arrays(id_offsets, ids)


def fragment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets at text boundaries and before whitespace or punctuation ending a word."""
    candidates = np.flatnonzero(_OPENS_FRAGMENT[data[2:]]) + 2
    prev = data[candidates - 1]
    ends_word = _IS_VISIBLE_ASCII[prev] | (
        (prev >= 0x80) & ~_MAY_BE_WIDE_SPACE[data[candidates - 2]]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        _IS_SPACE[data[candidates]], ends_word, _IS_ALPHANUMERIC[prev]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def is_wordwise(definition: dict) -> bool:
    """Return whether encoding fragments separately gives the same ids as encoding the full text."""
    normalizer = definition["normalizer"] or {"normalizers": []}
    return (
        definition["pre_tokenizer"] in _WORDWISE_PRE_TOKENIZERS
        and all(
            n in _WORDWISE_NORMALIZERS
            for n in normalizer.get("normalizers", [normalizer])
        )
        and not definition["model"].get("dropout")
        and not any(
            any(
                token[option]
                for option in ("lstrip", "rstrip", "single_word", "normalized")
            )
            or _OPENS_FRAGMENT[list(token["content"].encode())].any()
            for token in definition["added_tokens"]
        )
    )
