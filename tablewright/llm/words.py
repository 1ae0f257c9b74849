"""Vectorized word tokenization and hashing that operate directly on UTF-8 bytes."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_classes(separators: str, punctuation: str = "") -> bytes:
    """Build a byte lookup table for tokenization.

    A word is a run of ASCII ``punctuation`` or a run of any other non-separator bytes.
    """
    return bytes(
        0 if chr(b) in separators else 2 if chr(b) in punctuation else 1
        for b in range(256)
    )


BY_SPACE = byte_classes(string.whitespace)
BY_LINE = byte_classes("\n")
WORDS_AND_PUNCTUATION = byte_classes(string.whitespace, string.punctuation)
WORDS_ONLY = byte_classes("".join(c for c in map(chr, range(128)) if not c.isalnum()))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. Text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, class_table: bytes = BY_SPACE, lower: bool = False
    ) -> Words:
        """Tokenize texts with a ``byte_classes`` table; ``lower`` first lowercases A to Z."""
        raw, offsets = concat_bytes(texts, after=b"\n")
        raw = raw.lower() if lower else raw
        classes = np.frombuffer(raw.translate(class_table), np.uint8)
        boundaries = np.flatnonzero(np.diff(classes, prepend=np.uint8(0)) != 0)
        word_runs = np.flatnonzero(classes[boundaries])
        starts = boundaries[word_runs]
        word_bytes = np.frombuffer(raw, np.uint8)[classes != 0]
        encoded = binary_array(
            word_bytes, lengths_to_offsets(boundaries[word_runs + 1] - starts)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def vocabulary_hashes(self) -> np.ndarray:
        terms = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return self.vocabulary_hashes()[self.ids]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values within each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def in_repeated_windows(self, width: int) -> np.ndarray:
        """Flag words covered by an n-gram of size ``width`` that repeats within the same text."""
        text_ids = self.owners()
        starts = window_starts(text_ids, width)
        keys = text_ids[starts]
        for offset in range(width):
            composite_keys = (
                keys.astype(np.int64) * len(self.vocabulary) + self.ids[starts + offset]
            )
            keys = pa.array(composite_keys).dictionary_encode().indices.to_numpy()
        repeated_starts = starts[np.bincount(keys)[keys] > 1]
        is_covered = np.zeros(len(self.ids), bool)
        for offset in range(width):
            is_covered[repeated_starts + offset] = True
        return is_covered


def count_bytes(texts: pa.Array, *byte_sets: bytes) -> list[np.ndarray]:
    """For each set of byte values, count the matching bytes in each text."""
    raw, offsets = concat_bytes(texts)
    masks = (
        raw.translate(bytes(b in byte_set for b in range(256)))
        for byte_set in byte_sets
    )
    match_positions = (np.flatnonzero(np.frombuffer(mask, bool)) for mask in masks)
    return [
        np.diff(np.searchsorted(positions, offsets)) for positions in match_positions
    ]


def window_starts(group_ids: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of each window of ``width`` items that lies within one group."""
    return np.flatnonzero(
        group_ids[: max(len(group_ids) - width + 1, 0)] == group_ids[width - 1 :]
    )


def window_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` items to 64 bits. The high bits are best mixed."""
    n_windows = max(len(items) - width + 1, 0)
    hashes = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        hashes += items[offset : offset + n_windows]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes * _HASH_MULTIPLIER


def hashes_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int32)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_bytes(
    values: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Concatenate strings, each wrapped in ``before`` and ``after``; return buffer and offsets."""
    prefix, suffix, separator = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    joined = pc.binary_join_element_wise(
        prefix, values.cast(pa.large_binary()), suffix, separator
    )
    offsets = lengths_to_offsets(pc.binary_length(joined).to_numpy())
    return (
        joined.buffers()[2][: offsets[-1]].to_pybytes() if offsets[-1] else b""
    ), offsets


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``n_bytes``, to bound NumPy memory usage."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = min(int(np.searchsorted(offsets, offsets[start] + n_bytes)), len(texts))
        yield slice(start, stop)
        start = stop


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array | np.ndarray | list],
    return_type: str,
    n_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of sanitized texts, producing one ``return_type`` value per text."""
    return map_slices(sanitize_text(text), func, return_type, n_bytes)


def map_slices(
    values: Column | str,
    func: Callable[[pa.Array], pa.Array | np.ndarray | list],
    return_type: str,
    n_bytes: int = SLICE_BYTES,
) -> Column:
    """Like ``map_texts``, but without sanitizing. Requires a non-null string or binary column."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def cast_results(results: pa.Array | np.ndarray | list) -> pa.Array:
        is_arrow = isinstance(results, pa.Array)
        return results.cast(arrow_type) if is_arrow else pa.array(results, arrow_type)

    def apply(batch: pa.Array) -> pa.Array:
        chunks = [
            cast_results(func(batch[chunk])) for chunk in iter_slices(batch, n_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(apply, spark_type)(values)


def use_small_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is already configured. Call at job startup.

    Executors hold several off-heap copies of each batch, and Spark's default allows batches of
    up to 64 MB.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def text_key(text: Column | str) -> Column:
    """Return the text's SHA-256 for use as a join key. Null is hashed as the empty string."""
    return unhex(sha2(sanitize_text(text), 256))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
