"""Align the output of two tokenizers over a corpus and count token id co-occurrences.

The counts map one vocabulary onto another, as needed for cross-tokenizer distillation or embedding
transfer. Documents are deduplicated by shuffling on their full text, so each distinct text is
tokenized and aligned once, and its id pairs are weighted by its number of copies. Partial
aggregation before the shuffle limits skew: even a text that makes up a third of the corpus is
shuffled only once per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    length,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
)

from tablewright.llm.counting import KEY_COUNTS, aggregate_counts
from tablewright.llm.token_links import A_ENDS, B_ENDS, BOTH_END, Linker
from tablewright.llm.tokenizing import ENCODE_BYTES
from tablewright.llm.words import (
    map_slices,
    lengths_to_offsets,
    sanitize_text,
    iter_slices,
    to_struct_array,
    text_key,
)
from tablewright.operators.joins import get_broadcast_threshold, lookup_join, measured
from tablewright.runtime import materialize, new_work_dir

_COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_METRICS_SCHEMA = (
    f"struct<{', '.join(f'{name} long' for name in _COUNTS)}, rare_pairs array<long>>"
)
_BYTES_PER_PAIR = 17
# Links compress about 5x and readers decompress a row group at a time, so keep row groups small.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str) -> TokenAlignment:
    """Tokenize each row's full ``text``, prefixed with a space, and align the two tokenizations.

    Each path points to a byte-level ``tokenizers`` JSON file or a SentencePiece model. Two tokens
    are linked if their byte ranges overlap. Special tokens are neither added nor recognised. A text
    yields no tokens if it is null or empty, or does not round-trip through both tokenizers.
    Duplicate rows are all counted, other columns are ignored, and empty input yields empty tables.
    """
    spark = docs.sparkSession
    definitions = [Path(path).read_bytes() for path in (a_path, b_path)]
    tokenizers = spark.sparkContext.broadcast({"definitions": definitions})
    text_counts = docs.groupBy(sanitize_text("text").alias("text")).agg(
        count("*").alias("copies")
    )
    links = map_slices(
        "text",
        lambda batch: _get_linker(tokenizers).link(batch),
        "binary",
        ENCODE_BYTES,
    )
    aligned = text_counts.select(
        text_key("text").alias("text_key"), "copies", links.alias("links")
    )
    links_dir = new_work_dir(spark, "links")
    aligned.write.options(**_WRITE_OPTIONS).parquet(links_dir)
    texts = spark.read.schema(aligned.schema).parquet(links_dir)

    weighted_links = texts.select("copies", "links")
    partial_counts = weighted_links.mapInArrow(
        partial(_count_pairs, tokenizers), KEY_COUNTS
    )
    counts = partial_counts.groupBy("key").agg(F.sum("n").alias("count"))
    a_id = shiftright("key", 32)
    b_id = col("key").bitwiseAND(0xFFFFFFFF)
    # Each window partition is bounded by the size of vocabulary A.
    is_best = col("count") == F.max("count").over(Window.partitionBy(b_id))
    pairs = counts.select(
        a_id.alias("a_id"), b_id.alias("b_id"), "count", is_best.alias("is_best")
    )
    return TokenAlignment(texts, measured(pairs).rows, tokenizers)


@dataclass(frozen=True)
class TokenAlignment:
    """The result of aligning two tokenizers, as two materialized tables.

    ``texts`` has one row per distinct text, with its ``text_key``, number of ``copies`` and packed
    ``links``. ``pairs`` has one row per linked ``a_id`` and ``b_id``, with its corpus-wide link
    ``count``. ``is_best`` flags the most frequently linked A id for each B id, including ties.
    """

    texts: DataFrame
    pairs: DataFrame
    _tokenizers: Broadcast

    def vocabulary_map(self) -> DataFrame:
        """Map each B token to the weighted A tokens that can initialize its embedding.

        Each row has ``b_id``, ``b_token`` (its bytes), ``n_links`` and ``sources``, an array of
        every linked ``a_id`` with its ``a_token`` and ``share`` of the links. Sources are sorted by
        descending share, then by id. Tokens that do not occur in the corpus are omitted.
        """
        tokenizers = self._tokenizers

        def token_column(side: str) -> Column:
            def decode_ids(ids: pa.Array) -> pa.Array:
                return (
                    getattr(_get_linker(tokenizers), side)
                    .spellings.take(ids)
                    .cast(pa.binary())
                )

            return arrow_udf(decode_ids, "binary")(f"{side}_id").alias(f"{side}_token")

        def to_source_struct(entry: Column) -> Column:
            share = (-entry["lag"] / col("n_links")).alias("share")
            return struct(
                entry["a_id"].alias("a_id"), entry["a_token"].alias("a_token"), share
            )

        # Each collected list is bounded by the size of vocabulary A.
        entries = collect_list(struct((-col("count")).alias("lag"), "a_id", "a_token"))
        return (
            self.pairs.select("*", token_column("a"), token_column("b"))
            .groupBy("b_id", "b_token")
            .agg(F.sum("count").alias("n_links"), sort_array(entries).alias("sources"))
            .withColumn("sources", transform("sources", to_source_struct))
        )

    def groups(self) -> Column:
        """Format the ids in ``texts`` as ``a1,a2|b1;a3|b2``, grouped by shared token boundaries."""
        tokenizers = self._tokenizers
        return map_slices(
            "links", lambda links: _get_linker(tokenizers).groups(links), "string"
        )

    def measure(self, docs: DataFrame, **extra_exprs: Column) -> DataFrame:
        """Return ``doc_id`` and alignment metrics per row of ``docs``, even for null or duplicate ids.

        The metrics are the token counts (``n_a``, ``n_b``), ``n_groups``, ``n_links``, the number
        of links with an ``is_best`` pair (``n_best``) and the sum of pair counts over all links
        (``count_sum``). They are 0 for a text without tokens, and null for one that was not aligned.
        ``extra_exprs`` adds expressions over ``texts``, evaluated once per distinct text.

        The most frequent pairs are broadcast, up to the broadcast threshold, and looked up
        map-side. The remaining pairs contain no hot keys and go through a shuffle join.
        """
        min_count, has_rare = self._least_common_count()
        common = self._share(self.pairs.filter(col("count") >= min_count))
        metrics = map_slices(
            "links",
            partial(_compute_metrics, self._tokenizers, common),
            _METRICS_SCHEMA,
        )
        extra_columns = [expr.alias(name) for name, expr in extra_exprs.items()]
        texts = self.texts.select("text_key", metrics.alias("_found"), *extra_columns)
        texts = texts.select("text_key", "_found.*", *extra_exprs)
        if has_rare:
            texts = self._with_rare_pairs(materialize(texts), min_count)
        keyed_docs = docs.select("doc_id", text_key("text").alias("text_key"))
        return lookup_join(keyed_docs, texts.drop("rare_pairs"), ["text_key"]).drop(
            "text_key"
        )

    def _least_common_count(self) -> tuple[int, bool]:
        """Return the power-of-two count cutoff for broadcasting, and whether any pair is below it."""
        n_bits = length(F.bin("count"))
        histogram = sorted(self.pairs.groupBy(n_bits).count().collect(), reverse=True)
        max_pairs = get_broadcast_threshold(self.pairs.sparkSession) // _BYTES_PER_PAIR
        for (bits, _), n_pairs in zip(histogram, accumulate(n for _, n in histogram)):
            if n_pairs > max_pairs:
                return 1 << bits, True
        return 1, False

    def _share(self, pairs: DataFrame) -> Broadcast:
        table = pairs.select(_pair_key(), "count", "is_best").toArrow().sort_by("pair")
        # Append a sentinel larger than any key so that searchsorted always returns a valid index.
        sentinel = {"pair": np.iinfo(np.int64).max, "count": 0, "is_best": False}
        arrays = {
            name: np.append(table[name].to_numpy(), value)
            for name, value in sentinel.items()
        }
        return pairs.sparkSession.sparkContext.broadcast(arrays)

    def _with_rare_pairs(self, texts: DataFrame, min_count: int) -> DataFrame:
        rare_pairs = self.pairs.filter(col("count") < min_count).select(
            _pair_key(), "count", "is_best"
        )
        rare_metrics = (
            texts.select("text_key", explode("rare_pairs").alias("pair"))
            .join(rare_pairs, "pair")
            .groupBy("text_key")
            .agg(
                count_if("is_best").alias("_n_best"), F.sum("count").alias("_count_sum")
            )
        )
        totals = {
            n: col(n) + coalesce(f"_{n}", lit(0)) for n in ("n_best", "count_sum")
        }
        return (
            texts.join(rare_metrics, "text_key", "left")
            .withColumns(totals)
            .drop("_n_best", "_count_sum")
        )


def _pair_key() -> Column:
    return (shiftleft("a_id", 32) + col("b_id")).alias("pair")


def _get_linker(tokenizers: Broadcast) -> Linker:
    """Return the worker's linker, stored on the broadcast value to reuse its cache across tasks."""
    worker_state = tokenizers.value
    if "linker" not in worker_state:
        worker_state["linker"] = Linker(*worker_state["definitions"])
    return worker_state["linker"]


def _factorize_pairs(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode id pairs, returning the distinct keys and each link's index into them."""
    encoded = pa.array(
        links["a"].astype(np.int64) << 32 | links["b"]
    ).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _count_pairs(
    tokenizers: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_slice(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        links, offsets = _get_linker(tokenizers).unpack(texts["links"])
        pairs, pair_indices = _factorize_pairs(links)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(
            counts,
            pair_indices,
            np.repeat(texts["copies"].to_numpy(), np.diff(offsets)),
        )
        return pairs, counts

    return aggregate_counts(
        count_slice(batch[part])
        for batch in batches
        for part in iter_slices(batch["links"], ENCODE_BYTES)
    )


def _compute_metrics(
    tokenizers: Broadcast, common: Broadcast, packed: pa.Array
) -> pa.StructArray:
    """Compute per-text metrics from the broadcast pairs, and list the pair keys of unmatched links."""
    links, offsets = _get_linker(tokenizers).unpack(packed)
    pairs, pair_indices = _factorize_pairs(links)
    lookup = common.value
    end_flags = links["ends"].copy()
    positions = np.searchsorted(lookup["pair"], pairs)
    is_common = lookup["pair"][positions] == pairs
    rare_links = np.flatnonzero(~is_common[pair_indices])

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    return to_struct_array(
        n_a=count_per_text(end_flags != B_ENDS),
        n_b=count_per_text(end_flags != A_ENDS),
        n_groups=count_per_text(end_flags == BOTH_END),
        n_links=np.diff(offsets),
        n_best=count_per_text((lookup["is_best"][positions] & is_common)[pair_indices]),
        count_sum=np.diff(
            lengths_to_offsets((lookup["count"][positions] * is_common)[pair_indices])[
                offsets
            ]
        ),
        rare_pairs=pa.LargeListArray.from_arrays(
            np.searchsorted(rare_links, offsets), pairs[pair_indices[rare_links]]
        ),
    )
