"""Approximate string matching of items against texts within a single task.

By the pigeonhole principle, if an item occurs with at most ``k`` edits, one of any ``k + 1``
disjoint pieces of it occurs unchanged. Exact hits on those pieces therefore locate all candidates,
and Myers' bit-parallel algorithm (J. ACM 46(3), 1999) computes their edit distance. Matching is
word-level: case, punctuation and spacing are ignored, and each Chinese or Japanese character
counts as a word.

Any disjoint pieces work, so they are chosen to avoid n-grams that many items share, such as a
prompt. Hits are prefiltered by word overlap in NumPy before their edit distance is computed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.words import (
    WORDS_ONLY,
    Words,
    hashes_to_buckets,
    lengths_to_offsets,
    window_hashes,
    window_starts,
)

MAX_PIECE_WORDS = 5

_SHARED_NGRAM_SIZE = 3
_FEW_ITEMS = 16
_CHUNK_SIZE = 1 << 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``."""
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    last_row_mask = 1 << len(pattern) - 1
    all_rows_mask = 2 * last_row_mask - 1
    # Vertical deltas: bit i is set if row i of the current column is the previous row +1 or -1.
    v_pos, v_neg = all_rows_mask, 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, start=1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = ((match_mask & v_pos) + v_pos) ^ v_pos | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row_mask) - bool(h_neg & last_row_mask)
        if distance < best[0]:
            best = distance, end
        v_neg = h_pos << 1 & diag_zero & all_rows_mask
        v_pos = (h_neg << 1 | ~(h_pos << 1 | diag_zero)) & all_rows_mask
    return best


def split_normalized_words(texts: pa.Array) -> Words:
    texts = pc.utf8_lower(texts)
    texts = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return Words.of(texts, WORDS_ONLY)


@dataclass(frozen=True)
class PieceIndex:
    """Search index of item word hashes, pieces sorted by ``hash``, and two hash filters."""

    item_ids: list[int | None]
    words: np.ndarray
    bounds: np.ndarray
    budgets: np.ndarray
    pieces: dict[str, np.ndarray]
    piece_lengths: list[int]
    may_be_piece: np.ndarray
    may_be_in_item: np.ndarray

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, error_percent: int) -> PieceIndex:
        words = split_normalized_words(texts)
        hashes = words.hashes()
        max_edits = words.counts * error_percent // 100
        item, start, length = _select_pieces(
            words, np.minimum(max_edits + 1, words.counts)
        )
        keys = np.zeros(len(item), np.uint64)
        lengths = np.unique(length).tolist()
        for width in lengths:
            keys[length == width] = window_hashes(hashes, width)[start[length == width]]
        order = np.argsort(keys)
        offset = start - words.bounds[item]
        pieces = {"hash": keys[order], "item": item[order], "offset": offset[order]}
        filters = _build_hash_filter(keys, 256), _build_hash_filter(
            _hash_item_words(words.owners(), hashes), 16
        )
        return cls(
            item_ids.to_pylist(),
            hashes,
            words.bounds,
            max_edits,
            pieces,
            lengths,
            *filters,
        )

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's matches within the edit budget as (item id, distance, length, end)."""
        words = split_normalized_words(texts)
        hashes = words.hashes()
        spans_by_item = defaultdict(list)
        for items, starts, positions in self._hits(hashes):
            for item, *span in self._promising(
                items, starts, positions, hashes, words.bounds
            ):
                spans_by_item[item].append(span)

        matches: list[set[tuple]] = [set() for _ in range(len(texts))]
        for item, spans in spans_by_item.items():
            pattern = self.words[self.bounds[item] : self.bounds[item + 1]].tolist()
            best_by_text: dict[int, tuple[int, int]] = {}
            for text_idx, low, high in _merge_intervals(spans):
                distance, end = find_best_match(pattern, hashes[low:high].tolist())
                if distance < best_by_text.get(text_idx, (self.budgets[item] + 1,))[0]:
                    best_by_text[text_idx] = distance, low + end - int(
                        words.bounds[text_idx]
                    )
            for text_idx, (distance, end) in best_by_text.items():
                matches[text_idx].add(
                    (self.item_ids[item], distance, len(pattern), end)
                )
        return [list(text_matches) for text_matches in matches]

    def _hits(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield exact piece hits in chunks of (items, implied item starts, piece positions)."""
        for width in self.piece_lengths:
            windows = window_hashes(hashes, width)
            positions = np.flatnonzero(_might_contain(self.may_be_piece, windows))
            lows = np.searchsorted(self.pieces["hash"], windows[positions], "left")
            highs = np.searchsorted(self.pieces["hash"], windows[positions], "right")
            for hit, piece in _expand_ranges(lows, highs):
                position = positions[hit]
                yield self.pieces["item"][piece], position - self.pieces["offset"][
                    piece
                ], position

    def _promising(
        self,
        items: np.ndarray,
        starts: np.ndarray,
        positions: np.ndarray,
        hashes: np.ndarray,
        bounds: np.ndarray,
    ) -> list[list[int]]:
        """Return ``(item, text, low, high)`` for spans containing enough of their item's words."""
        text_idx = np.searchsorted(bounds, positions, "right") - 1
        order = np.lexsort((starts, items))
        hits = np.array([items, starts, text_idx])[:, order]
        items, starts, text_idx = hits[:, np.diff(hits, prepend=-1).any(axis=0)]

        sizes = self.bounds[items + 1] - self.bounds[items]
        max_edits = self.budgets[items]
        lows = np.maximum(starts - max_edits, bounds[text_idx])
        highs = np.minimum(starts + sizes + max_edits, bounds[text_idx + 1])
        overlap = np.zeros(len(items), np.int64)
        for hit, word in _expand_ranges(lows, highs):
            in_item = _might_contain(
                self.may_be_in_item, _hash_item_words(items[hit], hashes[word])
            )
            np.add.at(overlap, hit[in_item], 1)
        return np.column_stack([items, text_idx, lows, highs])[
            overlap >= sizes - max_edits
        ].tolist()


def _select_pieces(
    words: Words, n_pieces: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item, start and length of disjoint pieces, favouring distinctive words.

    Each item is split into equal-weight segments, and each piece is the highest-weight short
    window in its segment.
    """
    cum_weights = np.append(0, np.cumsum(_compute_word_weights(words)))
    item = np.repeat(np.arange(len(n_pieces)), n_pieces)
    ordinal = np.arange(len(item)) - lengths_to_offsets(n_pieces)[item]
    count = n_pieces[item]
    low = words.bounds[item]
    high = words.bounds[item + 1]
    target_weight = (
        cum_weights[low] + (cum_weights[high] - cum_weights[low]) * ordinal / count
    )
    nearest = np.searchsorted((cum_weights[:-1] + cum_weights[1:]) / 2, target_weight)
    # Ensure that every segment has at least one word.
    starts = ordinal + np.maximum.accumulate(
        np.clip(nearest - ordinal, low, high - count)
    )
    ends = np.minimum(np.append(starts[1:], len(words.ids)), high)

    length = np.minimum(ends - starts, MAX_PIECE_WORDS)
    n_windows = ends - starts - length + 1
    segment = np.repeat(np.arange(len(item)), n_windows)
    offsets = lengths_to_offsets(n_windows)[:-1]
    candidate_starts = np.arange(len(segment)) + (starts - offsets)[segment]
    neg_weights = (
        cum_weights[candidate_starts] - cum_weights[candidate_starts + length[segment]]
    )
    return item, candidate_starts[np.lexsort((neg_weights, segment))[offsets]], length


def _compute_word_weights(words: Words) -> np.ndarray:
    """Weight each word from about 1 down towards 0 as more items share an n-gram containing it."""
    items = words.owners()
    starts = window_starts(items, _SHARED_NGRAM_SIZE)
    encoded = pa.array(
        window_hashes(words.hashes(), _SHARED_NGRAM_SIZE)[starts]
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    doc_freq = np.bincount(
        pc.unique(items[starts] << 32 | codes).to_numpy() & 0xFFFFFFFF
    )[codes]
    max_doc_freq = np.ones(len(words.ids))
    for offset in range(_SHARED_NGRAM_SIZE):
        max_doc_freq[starts + offset] = np.maximum(
            max_doc_freq[starts + offset], doc_freq
        )
    return 1 / (1 + max_doc_freq / _FEW_ITEMS)


def _expand_ranges(
    lows: np.ndarray, highs: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into (range indices, values) arrays, yielding chunks to bound memory use."""
    offsets = lengths_to_offsets(highs - lows)
    start = 0
    while start < len(lows):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + _CHUNK_SIZE)), len(lows)
        )
        indices = np.repeat(
            np.arange(start, stop), highs[start:stop] - lows[start:stop]
        )
        yield indices, np.arange(offsets[start], offsets[stop]) + lows[
            indices
        ] - offsets[indices]
        start = stop


def _merge_intervals(spans: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for text_idx, low, high in sorted(spans):
        if merged and low < merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], high)
        else:
            merged.append([text_idx, low, high])
    return merged


def _hash_item_words(items: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return word_hashes + items.astype(np.uint64) * _HASH_MULTIPLIER


def _build_hash_filter(keys: np.ndarray, slots_per_key: int) -> np.ndarray:
    bits = min((len(keys) * slots_per_key + 1).bit_length(), 24)
    hash_filter = np.zeros(1 << bits, bool)
    hash_filter[hashes_to_buckets(keys, bits)] = True
    return hash_filter


def _might_contain(hash_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return hash_filter[hashes_to_buckets(keys, len(hash_filter).bit_length() - 1)]
