"""Shingle sets, min-max signatures, and exact Jaccard comparison of blocks of sets.

Min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013) keeps the minimum and
maximum value under each permutation. Each matches between two sets with probability equal to
their Jaccard similarity, so a signature needs half as many permutations as MinHash. The two are
negatively correlated, which also lowers the variance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tablewright.llm.words import (
    Words,
    lengths_to_offsets,
    iter_slices,
    to_struct_array,
    window_hashes,
)

SKETCH = "struct<n_shingles long, fingerprint binary, buckets array<long>>"

_MAX_BANDS = 48
_MAX_BAND_ROWS = 16
_CHUNK_SIZE = 2048


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Texts are split on ASCII whitespace, with A-Z lowercased, into shingles of ``words`` words. A
    shorter text is a single shingle, and a text with no words has none. Shingles are compared by
    64-bit hash. LSH banding misses a pair exactly at the threshold with probability at most
    ``miss_rate``.
    """

    words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    seed: int = 1

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100 or not 0 < self.miss_rate < 1:
            raise ValueError(f"{self} is out of range")

    @property
    def banding(self) -> tuple[int, int]:
        """The (even) band count and rows per band, using the most rows that 48 bands allow."""
        for n_rows in range(_MAX_BAND_ROWS, 0, -1):
            band_miss_rate = max(1 - (self.percent / 100) ** n_rows, self.miss_rate)
            n_bands = 2 * math.ceil(math.log(self.miss_rate, band_miss_rate) / 2)
            if n_bands <= _MAX_BANDS:
                break
        return n_bands, n_rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        sets = []
        for row_slice in iter_slices(texts):
            words = Words.of(texts[row_slice], lower=True)
            hashes = words.hashes()
            windows = window_hashes(hashes, self.words)
            for start, stop in pairwise(words.bounds.tolist()):
                if stop - start < self.words:
                    sets.append(window_hashes(hashes[start:stop], max(stop - start, 1)))
                else:
                    shingles = np.sort(windows[start : stop - self.words + 1])
                    sets.append(
                        shingles[
                            np.concatenate([[True], shingles[1:] != shingles[:-1]])
                        ]
                    )
        return sets

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return each non-empty set's minima under all permutations, followed by its maxima."""
        n_bands, n_rows = self.banding
        draws = (
            xxhash.xxh32_intdigest(b"%d" % i, self.seed)
            for i in range(n_bands * n_rows // 2)
        )
        # Multiplying by an odd number permutes the 32-bit integers.
        multipliers = np.fromiter(draws, np.uint32)[:, None] | np.uint32(1)
        minima = np.full((len(sets), len(multipliers)), 0xFFFFFFFF, np.uint32)
        maxima = np.zeros_like(minima)
        for shingles, set_minima, set_maxima in zip(sets, minima, maxima):
            values = (shingles >> np.uint64(32)).astype(np.uint32)
            for start in range(0, len(values), _CHUNK_SIZE):
                permuted = multipliers * values[start : start + _CHUNK_SIZE]
                np.minimum(set_minima, permuted.min(axis=1), out=set_minima)
                np.maximum(set_maxima, permuted.max(axis=1), out=set_maxima)
        return np.hstack([minima, maxima])

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``SKETCH`` per text: set size, 128-bit fingerprint and one bucket per band.

        No band contains both the minimum and maximum of a permutation, so its rows match
        independently. An empty set has a null fingerprint and no buckets.
        """
        n_bands, n_rows = self.banding
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        signatures = self.signatures([shingles for shingles in sets if len(shingles)])
        band_hashes = window_hashes(signatures.ravel(), n_rows)[::n_rows].reshape(
            -1, n_bands
        )
        buckets = (
            (band_hashes + np.arange(n_bands, dtype=np.uint64)).view(np.int64).ravel()
        )
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        return to_struct_array(
            n_shingles=sizes,
            fingerprint=pa.array(digests, pa.binary()),
            buckets=pa.LargeListArray.from_arrays(
                lengths_to_offsets((sizes > 0) * n_bands), buckets
            ),
        )

    def components(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compare non-empty sets exactly and label each with the lowest index in its component."""
        sizes = np.array([len(shingles) for shingles in sets])
        overlaps = _intersection_sizes(sets, sizes)
        return _label_components(self._is_linked(overlaps, sizes, sizes))

    def links_between(
        self, left: PackedSets, right: PackedSets
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes with a verified match in the other block, and their component roots."""
        is_linked = self._is_linked(
            left.intersection_sizes(right), left.sizes, right.sizes
        )
        left_mask = is_linked.any(axis=1)
        right_mask = is_linked.any(axis=0)
        nodes = np.concatenate([left.nodes[left_mask], right.nodes[right_mask]])
        adjacency = np.zeros((len(nodes), len(nodes)), bool)
        adjacency[: left_mask.sum(), left_mask.sum() :] = is_linked[left_mask][
            :, right_mask
        ]
        return nodes, nodes[_label_components(adjacency | adjacency.T)]

    def _is_linked(
        self, overlaps: np.ndarray, n_left: np.ndarray, n_right: np.ndarray
    ) -> np.ndarray:
        return (100 + self.percent) * overlaps >= self.percent * (
            n_left[:, None] + n_right
        )


@dataclass(frozen=True)
class PackedSets:
    """A dictionary-encoded block of shingle sets, built once and reused across comparisons.

    ``places`` holds each set's indices into the block's sorted ``shingles``, and ``sizes`` holds
    the set sizes. Near-duplicates have almost identical index lists, which compress to a fraction
    of the text size.
    """

    nodes: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, sets: Sequence[np.ndarray]) -> PackedSets:
        shingles, indices = np.unique(np.concatenate(sets), return_inverse=True)
        downcast_indices = indices.astype(np.min_scalar_type(len(shingles)))
        return cls(nodes, np.array(list(map(len, sets))), shingles, downcast_indices)

    @classmethod
    def from_bytes(cls, buffer: pa.Buffer) -> PackedSets:
        batch = pa.ipc.open_stream(buffer).read_next_batch()
        return cls(*(column.values.to_numpy() for column in batch.columns))

    def to_bytes(self) -> bytes:
        columns = {
            k: pa.ListArray.from_arrays([0, len(v)], v) for k, v in vars(self).items()
        }
        batch = pa.record_batch(columns)
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    def intersection_sizes(self, other: PackedSets) -> np.ndarray:
        """Compute cross-block intersection sizes by multiplying incidence matrices in chunks."""
        _, *shared = np.intersect1d(
            self.shingles, other.shingles, True, return_indices=True
        )
        overlaps = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for left, right in zip(
            self._incidences(shared[0]), other._incidences(shared[1])
        ):
            overlaps += (left @ right.T).astype(np.int64)
        return overlaps

    def _incidences(self, shared: np.ndarray) -> Iterator[np.ndarray]:
        column_map = np.full(len(self.shingles), -1, np.int32)
        column_map[shared] = np.arange(len(shared))
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        columns = column_map[self.places]
        for start in range(0, len(shared), _CHUNK_SIZE):
            incidence = np.zeros(
                (len(self.sizes), min(len(shared) - start, _CHUNK_SIZE)), np.float32
            )
            in_chunk = np.flatnonzero(
                (start <= columns) & (columns < start + _CHUNK_SIZE)
            )
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            yield incidence


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _intersection_sizes(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Count shared shingles per pair: the incidence matrix times its transpose, in chunks."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_repeat = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    splits = np.flatnonzero(np.diff(columns // _CHUNK_SIZE)) + 1
    for rows, chunk in zip(
        np.split(set_ids, splits), np.split(columns % _CHUNK_SIZE, splits)
    ):
        incidence = np.zeros((len(sets), chunk.max(initial=0) + 1), np.float32)
        incidence[rows, chunk] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
