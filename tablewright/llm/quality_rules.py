"""Keep documents whose n-grams are about as likely in trusted text as in the raw corpus.

Both corpora are modelled as multinomials over hashed unigrams and bigrams (Xie et al., "Data
Selection for Language Models via Importance Resampling", 2023). Case is preserved and each run of
punctuation is a token, since all-caps text and markup often signal low quality. Count-based
heuristics reject what a bag of n-grams cannot detect: texts that are too short or repetitive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewright.llm.words import (
    BY_LINE,
    WORDS_AND_PUNCTUATION,
    Words,
    hashes_to_buckets,
    count_bytes,
    map_texts,
    sanitize_text,
    iter_slices,
    to_struct_array,
    window_hashes,
    window_starts,
)
from tablewright.operators.columns import unique_column_name
from tablewright.runtime import map_concurrently

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_RESULT_FIELDS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "log_ratio": "double",
}


@dataclass(frozen=True, eq=False)
class QualityRules:
    """Quality filter whose ``log_ratios`` holds ``ln(p_trusted / p_raw)`` per n-gram bucket.

    A document is rejected if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them fall in repeated trigrams. Otherwise it is kept if its mean log
    ratio is at least ``min_log_ratio``. The default tolerates n-grams that are about 20% less
    likely in trusted text, so atypical documents can still pass.
    """

    log_ratios: np.ndarray
    min_log_ratio: float = -0.2
    min_words: int = 50
    max_repeat_percent: int = 50

    @classmethod
    def fit(
        cls, trusted: DataFrame, raw: DataFrame, bits: int = 14, **thresholds
    ) -> QualityRules:
        """Fit on the n-gram counts of both ``text`` columns, hashed into ``2 ** bits`` buckets.

        The trusted distribution is smoothed towards the raw one with a prior of ten n-grams per
        bucket. Without trusted text all log ratios are therefore 0, and only the count-based rules
        reject documents. Duplicate rows count each time, and null texts are ignored.
        """
        n_trusted, n_raw = map_concurrently(
            raw.sparkSession, lambda docs: _count_ngrams(docs, bits), [trusted, raw]
        )
        raw_probs = (n_raw + 1) / (n_raw + 1).sum()
        prior = 10 << bits
        ratios = (n_trusted / raw_probs + prior) / (n_trusted.sum() + prior)
        return cls(np.log(ratios), **thresholds)

    def assess(self, docs: DataFrame) -> DataFrame:
        """Add text statistics, ``base_failed``, ``kept`` and ``log_ratio`` to each row.

        Results depend only on the full text, so duplicate rows get identical results. Null or
        empty text has all-zero counts and is rejected, and an empty DataFrame stays empty. Input
        columns with the same names are overwritten.
        """
        result_col = unique_column_name("_verdict", docs)
        assessed = docs.withColumn(result_col, self._verdict())
        return assessed.withColumns(
            {name: col(result_col)[name] for name in _RESULT_FIELDS}
        ).drop(result_col)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that ``assess`` marks as ``kept``, leaving columns unchanged."""
        return docs.filter(self._verdict()["kept"])

    def _verdict(self) -> Column:
        fields = ", ".join(
            f"{name} {data_type}" for name, data_type in _RESULT_FIELDS.items()
        )
        return map_texts("text", self._assess_texts, f"struct<{fields}>")

    def _assess_texts(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts)
        n_repeat_words = words.per_text(words.in_repeated_windows(_REPEAT_WINDOW))
        is_repetitive = 100 * n_repeat_words > self.max_repeat_percent * words.counts
        base_failed = (words.counts < self.min_words) | is_repetitive
        word_lengths = pc.utf8_length(
            words.vocabulary.cast(pa.large_string())
        ).to_numpy()

        buckets, text_indices = _hash_ngrams(
            texts, len(self.log_ratios).bit_length() - 1
        )
        total = np.bincount(text_indices, self.log_ratios[buckets], len(texts))
        log_ratio = total / np.maximum(
            np.bincount(text_indices, minlength=len(texts)), 1
        )
        return to_struct_array(
            n_words=words.counts,
            word_chars=words.per_text(word_lengths[words.ids]),
            n_symbols=count_bytes(texts, _SYMBOLS)[0],
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=n_repeat_words,
            base_failed=base_failed,
            kept=~base_failed & (log_ratio >= self.min_log_ratio),
            log_ratio=log_ratio,
        )


def _hash_ngrams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of each unigram and bigram."""
    tokens = Words.of(texts, WORDS_AND_PUNCTUATION)
    hashes = tokens.hashes()
    text_indices = tokens.owners()
    bigram_starts = window_starts(text_indices, 2)
    ngram_hashes = np.concatenate([hashes, window_hashes(hashes, 2)[bigram_starts]])
    return hashes_to_buckets(ngram_hashes, bits), np.concatenate(
        [text_indices, text_indices[bigram_starts]]
    )


def _count_ngrams(docs: DataFrame, bits: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for part in iter_slices(batch[0]):
                counts += np.bincount(
                    _hash_ngrams(batch[0][part], bits)[0], minlength=len(counts)
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), 1 << bits)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = Words.of(texts, BY_LINE)
    has_word = pc.match_substring_regex(lines.vocabulary, r"[^ \t-\r]")
    _, first_indices = np.unique(lines.owners() << 32 | lines.ids, return_index=True)
    is_duplicate = has_word.to_numpy(zero_copy_only=False)[lines.ids]
    is_duplicate[first_indices] = False
    return lines.per_text(is_duplicate)
