"""Score toxicity with averaged subword embeddings and a linear softmax classifier.

Each word is represented by itself and its character 3- to 5-grams (Joulin et al., "Bag of Tricks
for Efficient Text Classification", 2017), so a misspelling not seen in training shares most of its
embeddings with the original word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tablewright.llm.learning import Adam, sigmoid
from tablewright.llm.words import (
    WORDS_ONLY,
    Words,
    hashes_to_buckets,
    concat_bytes,
    map_texts,
    lengths_to_offsets,
    sanitize_text,
    iter_slices,
    window_hashes,
    window_starts,
)
from tablewright.runtime import materialize, create_local_df

_NGRAM_SIZES = (3, 4, 5)
_MINIBATCH_BYTES = 256 << 10
# An informative subword is averaged with thousands of others, so it needs a high learning rate.
_EMBEDDING_RATE = 400.0
_OUTPUT_RATE = 0.001
_BIAS_RATE = 0.3
_PRIOR_TEXTS = 10
_SIGNIFICANT_Z_SCORE = 5
_MIN_RATE_SCALE = 1e-4
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Binary text classifier whose logits are ``mean(subword embeddings) @ output + bias``."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 10_000,
        max_bytes: int = 24 << 20,
        bits: int = 18,
        dimensions: int = 8,
        epochs: int = 3,
        steps: int = 300,
    ) -> ToxicityModel:
        """Train on the texts of a bounded sample of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

        Up to ``max_rows / 2`` ids per class are sampled by hash, keeping the lexicographically
        smallest text per id, untruncated. Each class gets half of ``max_bytes`` plus any budget
        the other leaves unused, and texts that exceed the remaining budget are skipped. A single
        task trains for ``epochs`` full epochs, or more if needed to reach ``steps`` steps, with
        classes weighted to match the full label distribution.

        Null ids, null labels and extra columns are ignored. An id with conflicting labels is
        treated as toxic. If no text of a class fits the budget, every score is the smoothed
        fraction of toxic labels.
        """
        valid_labels = labels.filter(
            col("doc_id").isNotNull() & col("toxic").isin(0, 1)
        )
        doc_labels = valid_labels.groupBy("doc_id").agg(
            F.max("toxic").cast("int").alias("toxic")
        )
        class_counts = dict(doc_labels.groupBy("toxic").count().collect())
        toxic_prior = (class_counts.get(1, 0) + 0.5) / (sum(class_counts.values()) + 1)
        id_hash = xxhash64("doc_id")
        clean, toxic = (
            doc_labels.filter(f"toxic = {y}").sort(id_hash).limit(max_rows // 2)
            for y in (0, 1)
        )
        # Rehash to interleave the classes, whose sampled id hashes span different ranges.
        sort_key = xxhash64(id_hash, "text")
        texts = docs.select("doc_id", "text").join(
            broadcast(clean.union(toxic)), "doc_id"
        )
        sample = texts.groupBy("doc_id", "toxic").agg(
            sanitize_text(F.min("text")).alias("text")
        )

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            minibatches = list(_iter_minibatches(batches, bits))
            parameters = _train(
                minibatches, toxic_prior, bits, dimensions, epochs, steps
            )
            yield pa.record_batch(
                {"weights": [param.tobytes() for param in parameters]}
            )

        train_df = (
            _limit_sample_bytes(sample, max_bytes)
            .repartition(1)
            .sortWithinPartitions(sort_key)
        )
        rows = train_df.mapInArrow(train_partition, "weights binary").collect()
        if not rows:
            return cls(*_train([], toxic_prior, bits, dimensions, epochs, steps))
        embeddings, output, bias = (
            np.frombuffer(row.weights, np.float32) for row in rows
        )
        return cls(
            embeddings.reshape(-1, dimensions), output.reshape(dimensions, 2), bias
        )

    def score(self, text: Column | str) -> Column:
        """Return P(toxic) for a text of any length. A text with no words uses only the bias."""
        margins = _margins(self.embeddings, self.output)
        bits = len(margins).bit_length() - 1
        intercept = float(self.bias[1] - self.bias[0])
        return map_texts(
            text,
            lambda texts: sigmoid(
                _SubwordBags.of(texts, bits).means(margins) + intercept
            ),
            "double",
        )


@dataclass(frozen=True)
class _SubwordBags:
    """Sparse text-by-subword matrix of relative frequencies, factored through the vocabulary."""

    buckets: np.ndarray
    word_of_bucket: np.ndarray
    word_ids: np.ndarray
    text_of_word: np.ndarray
    n_subwords: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bits: int) -> _SubwordBags:
        words = Words.of(pc.utf8_lower(texts), WORDS_ONLY)
        delimited, _ = concat_bytes(words.vocabulary, b"<", b">")
        chars = np.frombuffer(delimited.decode().encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        word_of_char = np.cumsum(chars == ord("<"), dtype=np.int32) - 1
        hashes = [words.vocabulary_hashes()]
        vocab_ids = [np.arange(len(words.vocabulary), dtype=np.int32)]
        for size in _NGRAM_SIZES:
            starts = window_starts(word_of_char, size)
            hashes.append(window_hashes(chars, size)[starts])
            vocab_ids.append(word_of_char[starts])
        word_of_bucket = np.concatenate(vocab_ids)
        n_subwords = np.maximum(
            words.per_text(np.bincount(word_of_bucket)[words.ids]), 1
        )
        buckets = hashes_to_buckets(np.concatenate(hashes), bits)
        return cls(
            buckets,
            word_of_bucket,
            words.ids,
            words.owners().astype(np.int32),
            n_subwords,
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average ``bucket_values`` over the subwords of each text."""
        word_totals = np.bincount(self.word_of_bucket, bucket_values[self.buckets])
        totals = np.bincount(
            self.text_of_word, word_totals[self.word_ids], len(self.n_subwords)
        )
        return totals / self.n_subwords

    def spread(self, text_values: np.ndarray, n_buckets: int) -> np.ndarray:
        """Distribute ``text_values`` over the buckets (the transpose of ``means``)."""
        word_totals = np.bincount(
            self.word_ids, (text_values / self.n_subwords)[self.text_of_word]
        )
        return np.bincount(self.buckets, word_totals[self.word_of_bucket], n_buckets)

    def of_each_text(self) -> Iterator[np.ndarray]:
        sorted_buckets = self.buckets[np.argsort(self.word_of_bucket, kind="stable")]
        word_buckets = pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.bincount(self.word_of_bucket)), sorted_buckets
        )
        bounds = np.searchsorted(self.text_of_word, np.arange(len(self.n_subwords) + 1))
        for start, stop in pairwise(bounds):
            yield word_buckets.take(
                np.unique(self.word_ids[start:stop])
            ).values.to_numpy()


def _margins(embeddings: np.ndarray, output: np.ndarray) -> np.ndarray:
    """Return each bucket's toxic minus clean logit, which is all a two-class softmax needs."""
    return embeddings @ (output[:, 1] - output[:, 0])


def _limit_sample_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Limit the sample to ``max_bytes`` using text sizes, without collecting the texts."""
    sample = materialize(sample)
    sizes = sample.select(
        xxhash64("doc_id"), "doc_id", "toxic", octet_length("text")
    ).collect()
    sizes_by_class = (
        [(i, n) for _, i, toxic, n in sorted(sizes) if toxic == y] for y in (0, 1)
    )
    selected_ids, remaining_bytes = [], 0
    for doc_sizes in sorted(
        sizes_by_class, key=lambda doc_sizes: sum(n for _, n in doc_sizes)
    ):
        remaining_bytes += max_bytes // 2
        for doc_id, n_bytes in doc_sizes:
            if n_bytes <= remaining_bytes:
                selected_ids.append([doc_id])
                remaining_bytes -= n_bytes
    ids_df = create_local_df(sample.sparkSession, selected_ids, "doc_id long")
    return sample.join(broadcast(ids_df), "doc_id", "left_semi")


def _iter_minibatches(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[tuple[_SubwordBags, np.ndarray]]:
    for batch in batches:
        for chunk in iter_slices(batch["text"], _MINIBATCH_BYTES):
            yield _SubwordBags.of(batch["text"][chunk], bits), batch["toxic"][
                chunk
            ].to_numpy().copy()


def _compute_gradients(
    parameters: Sequence[np.ndarray],
    bags: _SubwordBags,
    toxic: np.ndarray,
    weights: np.ndarray,
) -> list[np.ndarray]:
    """Return a minibatch's weighted cross-entropy gradients for embeddings, output and bias."""
    embeddings, output, bias = parameters
    scores = sigmoid(bags.means(_margins(embeddings, output)) + bias[1] - bias[0])
    errors = (scores - toxic) * weights[toxic]
    signs = np.array([-1, 1])
    margin_gradients = bags.spread(errors, len(embeddings)).astype(embeddings.dtype)
    return [
        np.outer(margin_gradients, output[:, 1] - output[:, 0]),
        np.outer(margin_gradients @ embeddings, signs),
        errors.sum() * signs,
    ]


def _train(
    minibatches: list[tuple[_SubwordBags, np.ndarray]],
    share: float,
    bits: int,
    size: int,
    epochs: int,
    steps: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise cross-entropy jointly over the active embeddings, output weights and bias."""
    embeddings = np.zeros((1 << bits, size), np.float32)
    output = np.random.default_rng(0).normal(size=(size, 2)).astype(np.float32)
    output /= np.abs(output[:, 1] - output[:, 0]).sum()
    bias = np.log([1 - share, share], dtype=np.float32)
    n_sampled = sum(
        (np.bincount(toxic, minlength=2) for _, toxic in minibatches), np.zeros(2)
    )
    if not n_sampled.all():
        return embeddings, output, bias

    weights = np.array([1 - share, share]) / n_sampled * len(minibatches)
    is_active = np.zeros(len(embeddings), bool)
    for bags, _ in minibatches:
        is_active[bags.buckets] = True
    bucket_to_row = (np.cumsum(is_active) - 1).astype(np.int32)
    epoch = [
        (replace(bags, buckets=bucket_to_row[bags.buckets]), toxic)
        for bags, toxic in minibatches
    ]
    schedule = epoch * max(epochs, -(-steps // len(epoch)))

    vectors = embeddings[is_active]
    parameters = vectors, output, bias
    learning_rates = (
        _EMBEDDING_RATE * _compute_rate_scales(epoch, len(vectors))[:, None],
        _OUTPUT_RATE,
        _BIAS_RATE,
    )
    optimisers = [
        Adam(*pair, len(schedule)) for pair in zip(parameters, learning_rates)
    ]
    for step, (bags, toxic) in enumerate(schedule):
        for optimiser, gradient in zip(
            optimisers, _compute_gradients(parameters, bags, toxic, weights)
        ):
            optimiser.step(gradient)
        vectors *= 1 - _WEIGHT_DECAY * (1 - step / len(schedule))
    embeddings[is_active] = vectors
    return embeddings, output, bias


def _compute_rate_scales(
    minibatches: list[tuple[_SubwordBags, np.ndarray]], n_buckets: int
) -> np.ndarray:
    """Return per-bucket learning rate multipliers from the log odds ratio and its significance.

    With a uniform learning rate, the model would overfit to rare subwords before finding the few
    informative ones. Every bucket still gets a nonzero rate.
    """
    doc_freq = np.zeros((2, n_buckets))
    for bags, toxic in minibatches:
        for label, buckets in zip(toxic, bags.of_each_text()):
            doc_freq[label, buckets] += 1
    n_total = doc_freq.sum(axis=0)
    prior = (doc_freq[1].sum() + 1) / (doc_freq.sum() + 2)
    toxic_rate = (doc_freq[1] + _PRIOR_TEXTS * prior) / (n_total + _PRIOR_TEXTS)
    log_odds_ratio = np.log(toxic_rate / (1 - toxic_rate) * (1 - prior) / prior)
    z_score = (doc_freq[1] - n_total * prior) / np.sqrt(
        n_total * prior * (1 - prior) + 1
    )
    scales = log_odds_ratio**2 * z_score**8 / (z_score**8 + _SIGNIFICANT_Z_SCORE**8)
    return (scales / (scales.max(initial=0) or 1) + _MIN_RATE_SCALE).astype(np.float32)
