"""Fingerprint documents using I-Match with randomised lexicons.

I-Match (Chowdhury et al., "Collection Statistics for Fast Duplicate Document Detection", 2002)
drops the most frequent terms, which are uninformative, and the rarest, which are typos and ids. It
hashes the sorted, distinct terms that remain. Changing one term changes that hash, so more hashes
are computed over random subsets of the lexicon (Kolcz et al., "Improved Robustness of
Signature-Based Near-Replica Detection via Lexicon Randomization", 2004). Here the subsets shrink
geometrically, so both short and long texts have signatures that an edit is unlikely to affect.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    nvl,
    reverse,
    sort_array,
    try_divide,
    when,
    zip_with,
)

from tablewright.llm.counting import KEY_COUNTS, aggregate_counts
from tablewright.llm.words import (
    WORDS_ONLY,
    Words,
    binary_array,
    map_texts,
    lengths_to_offsets,
    sanitize_text,
    iter_slices,
    text_key,
)
from tablewright.operators.columns import column, unique_column_name
from tablewright.operators.joins import MaterializedTable, lookup_join, measured
from tablewright.runtime import materialize

_SIGNATURES = "array<int>"


@dataclass(frozen=True)
class IMatch:
    """Settings for I-Match fingerprinting.

    A term is a lower-cased token delimited by ASCII whitespace and punctuation, identified by its
    64-bit hash. The lexicon holds terms that occur in at least two documents and whose inverse
    document frequency, ``ln(documents / documents with the term)``, is between ``min_idf`` and
    ``max_idf``. A text with fewer than ``min_terms`` lexicon terms falls back to using all its
    terms, since such texts would otherwise collide.

    Subset 0 is the whole lexicon, and the subset size halves every ``subsets_per_halving``
    subsets. Each is sampled independently. By default the last has one term in 57,000, which
    suits texts of up to about 20,000 distinct terms.
    """

    min_idf: float = 3.0
    max_idf: float = 10.0
    min_terms: int = 5
    n_subsets: int = 80
    subsets_per_halving: int = 5
    seed: int = 1

    def __post_init__(self):
        has_subsets = self.n_subsets > 0 and self.subsets_per_halving > 0
        if not (has_subsets and 0 <= self.min_idf <= self.max_idf):
            raise ValueError(f"{self} is out of range")

    def fit(self, docs: DataFrame, text_col: str = "text") -> Lexicon:
        """Build the lexicon from document frequencies, including null, empty and duplicate rows."""
        texts = docs.select(sanitize_text(column(text_col)).alias("text"))
        n_docs = docs.count()
        partial_counts = texts.mapInArrow(_count_documents, KEY_COUNTS).toDF(
            "term", "n"
        )
        counts = partial_counts.groupBy("term").agg(F.sum("n").alias("n_documents"))
        min_docs = max(math.ceil(n_docs * math.exp(-self.max_idf)), 2)
        max_docs = math.floor(n_docs * math.exp(-self.min_idf))
        return Lexicon(
            self,
            measured(counts.filter(col("n_documents").between(min_docs, max_docs))),
        )

    def signatures(self, terms: pa.Array) -> pa.ListArray:
        """Hash each sorted term list per subset, giving null where it has no terms in a subset."""
        encoded = terms.flatten().dictionary_encode()
        vocab = encoded.dictionary.to_numpy().view(np.uint64)
        indices = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(terms).to_numpy())
        hashes = np.full((len(terms), self.n_subsets), -1, np.int32)
        for subset in range(self.n_subsets):
            multiplier = np.uint64(
                xxhash.xxh64_intdigest(b"%d" % subset, self.seed) | 1
            )
            threshold = np.uint64(
                max(int(2.0 ** (64 - subset / self.subsets_per_halving)) - 1, 0)
            )
            sampled = np.flatnonzero((vocab * multiplier <= threshold)[indices])
            bounds = np.searchsorted(sampled, offsets)
            term_bytes = binary_array(
                vocab[indices[sampled]], np.unique(bounds) * vocab.itemsize
            )
            digests = map(
                xxhash.xxh32_intdigest, term_bytes.to_numpy(zero_copy_only=False)
            )
            hashes[bounds[1:] > bounds[:-1], subset] = (
                np.fromiter(digests, np.uint32) >> 1
            )
        values = pa.array(hashes.ravel(), mask=hashes.ravel() < 0)
        return pa.ListArray.from_arrays(
            np.arange(len(terms) + 1) * self.n_subsets, values
        )


@dataclass(frozen=True)
class Lexicon:
    """A distributed table of ``term`` and ``n_documents`` for corpus terms in the IDF range."""

    settings: IMatch
    terms: MaterializedTable

    def fingerprint(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add ``output_col``: one full-text signature per subset, null if they share no terms.

        Identical texts get identical fingerprints, as do texts that differ only in case, order,
        repetition or terms outside the lexicon. Texts that are null, empty or have no words get
        all-null signatures. All rows and other columns are preserved, and empty input gives empty
        output. A small lexicon is broadcast; a larger one is joined by term, with the same result.
        """
        text = column(text_col)
        if self.terms.is_small:
            fingerprint_fn = partial(_compute_fingerprints, self.settings, self._shared)
            return docs.withColumn(
                output_col, map_texts(text, fingerprint_fn, _SIGNATURES)
            )
        key_col = unique_column_name("_key", docs)
        result_col = unique_column_name("_found", docs)
        lookup = self._by_join(docs.select(sanitize_text(text).alias("text"))).toDF(
            key_col, result_col
        )
        joined = lookup_join(
            docs.withColumn(key_col, text_key(text)), lookup, [key_col]
        )
        return joined.withColumn(output_col, col(result_col)).drop(key_col, result_col)

    @cached_property
    def _shared(self) -> Broadcast:
        terms = self.terms.rows.select("term")
        return terms.sparkSession.sparkContext.broadcast(
            np.sort(terms.toArrow()[0].to_numpy())
        )

    def _by_join(self, texts: DataFrame) -> DataFrame:
        """Return the key and fingerprint of each distinct text."""
        settings = self.settings
        all_terms = map_texts("text", _distinct_terms, "array<long>")
        doc_terms = materialize(
            texts.distinct().select(text_key("text"), all_terms).toDF("key", "all")
        )
        exploded = doc_terms.select("key", explode("all").alias("term"))
        in_lexicon = lookup_join(exploded, self.terms, ["term"], "left_semi")
        matched = in_lexicon.groupBy("key").agg(
            sort_array(collect_list("term")).alias("kept")
        )
        has_enough_terms = array_size("kept") >= settings.min_terms
        selected_terms = when(has_enough_terms, col("kept")).otherwise(col("all"))

        def compute_signatures(terms: pa.Array) -> pa.Array:
            return settings.signatures(terms)

        joined = doc_terms.join(matched, "key", "left").withColumn(
            "kept", nvl("kept", array())
        )
        return joined.select(
            "key", arrow_udf(compute_signatures, _SIGNATURES)(selected_terms)
        )


def signature_similarity(
    left: Column | str, right: Column | str, n_subsets: int = 12
) -> Column:
    """Return the fraction of equal signatures in the ``n_subsets`` smallest subsets.

    Subsets where both signatures are null are skipped. Those compared hold one or two terms of the
    texts regardless of length, so the result tracks term overlap but slightly underestimates it.
    Identical fingerprints score 1, including those of texts with no words.
    """

    def compare(left_sig: Column, right_sig: Column) -> Column:
        return when(
            coalesce(left_sig, right_sig).isNotNull(), left_sig.eqNullSafe(right_sig)
        )

    matches = F.slice(
        reverse(array_compact(zip_with(left, right, compare))), 1, n_subsets
    )
    return aggregate(
        matches,
        array(lit(0), lit(0)),
        lambda acc, is_equal: array(acc[0] + is_equal.cast("int"), acc[1] + 1),
        lambda acc: coalesce(try_divide(acc[0], acc[1]), lit(1.0)),
    )


def _index_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary, each text's sorted distinct term indices, and their offsets."""
    words = Words.of(pc.utf8_lower(texts), WORDS_ONLY)
    terms, ranks = np.unique(
        words.vocabulary_hashes().view(np.int64), return_inverse=True
    )
    pairs = np.sort(words.owners() << 32 | ranks[words.ids])
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return (
        terms,
        pairs & 0xFFFFFFFF,
        np.searchsorted(pairs, np.arange(len(texts) + 1) << 32),
    )


def _distinct_terms(texts: pa.Array) -> pa.LargeListArray:
    terms, indices, offsets = _index_terms(texts)
    return pa.LargeListArray.from_arrays(offsets, terms[indices])


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    indexed = (
        _index_terms(batch[0][rows])
        for batch in batches
        for rows in iter_slices(batch[0])
    )
    return aggregate_counts(
        (terms, np.bincount(indices)) for terms, indices, _ in indexed
    )


def _compute_fingerprints(
    settings: IMatch, lexicon: Broadcast, texts: pa.Array
) -> pa.ListArray:
    terms, indices, offsets = _index_terms(texts)
    left, right = (
        np.searchsorted(lexicon.value, terms, side) for side in ("left", "right")
    )
    in_lexicon = (left < right)[indices]
    has_too_few_terms = (
        np.diff(lengths_to_offsets(in_lexicon)[offsets]) < settings.min_terms
    )
    selected = np.flatnonzero(
        in_lexicon | np.repeat(has_too_few_terms, np.diff(offsets))
    )
    term_lists = pa.LargeListArray.from_arrays(
        np.searchsorted(selected, offsets), terms[indices[selected]]
    )
    return settings.signatures(term_lists)
