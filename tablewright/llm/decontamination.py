"""Find documents that contain an exact or approximate match of a benchmark item.

Items are split into pieces by the pigeonhole principle, and exact piece matches are verified with
Myers' edit distance (see ``pieces``). A small benchmark is broadcast. A large one stays
distributed and is joined to the documents on its piece hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablewright.llm.pieces import MAX_PIECE_WORDS, PieceIndex, split_normalized_words
from tablewright.llm.words import (
    hashes_to_buckets,
    map_texts,
    sanitize_text,
    iter_slices,
    text_key,
    window_hashes,
    window_starts,
)
from tablewright.operators.columns import unique_column_name
from tablewright.operators.joins import MaterializedTable, lookup_join, measured

MIN_ITEM_WORDS = 8

_MATCHES = "array<struct<item_id long, distance long, item_words long, end_word long>>"
# Hash bits that index the bitmap of a large benchmark's pieces: 8 MB regardless of piece count.
_FLAG_BITS = 26


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``matches``: the items of ``benchmark`` (``item_id``, ``text``) that each row contains.

    An item matches if its word-level edit distance to some passage of the text is at most
    ``error_percent`` of its word count, rounded down. Each match has the ``item_id``, the minimum
    ``distance``, the ``item_words`` and the first ``end_word`` (exclusive) with that distance.

    Texts and items that are null or have no words never match, and texts are never truncated.
    Duplicate rows get identical matches, duplicate items are reported once, and ids may be null.
    Empty input gives empty output, and an existing ``matches`` column is replaced. Each task holds
    at most about ``block_bytes`` of items.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    columns = col("item_id").cast("long").alias("item_id"), sanitize_text("text").alias(
        "text"
    )
    items = measured(benchmark.select(*columns).distinct())
    if items.n_bytes <= block_bytes:
        return docs.withColumn(
            "matches", _match_by_broadcast(items.rows, error_percent)
        )

    key_col = unique_column_name("_digest", docs)
    result_col = unique_column_name("_found", docs)
    texts = docs.select(
        text_key("text").alias("key"), sanitize_text("text").alias("text")
    )
    matches_df = _by_join(texts, items.rows, error_percent, block_bytes).toDF(
        key_col, result_col
    )
    joined = lookup_join(
        docs.withColumn(key_col, text_key("text")), matches_df, [key_col]
    )
    matches = coalesce(result_col, array().cast(_MATCHES))
    return joined.withColumn("matches", matches).drop(key_col, result_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_ITEM_WORDS, **options
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, with their columns unchanged.

    Items with fewer than ``min_words`` words, such as the answer "A", are ignored because they
    match by chance. Use ``short_items`` to list them.
    """
    benchmark = benchmark.where(_count_words() >= min_words)
    temp_col = unique_column_name("_matches", docs)
    conflicting_cols = [name for name in docs.columns if name.lower() == "matches"]
    checked = find_contamination(
        docs.withColumnRenamed("matches", temp_col), benchmark, **options
    )
    clean = checked.where(size("matches") == 0).drop("matches")
    return clean.withColumnsRenamed({temp_col: name for name in conflicting_cols})


def short_items(benchmark: DataFrame, min_words: int = MIN_ITEM_WORDS) -> DataFrame:
    """Return the items that decontamination skips as too short to identify a document."""
    return benchmark.where(_count_words() < min_words)


def _count_words() -> Column:
    return map_texts("text", lambda texts: split_normalized_words(texts).counts, "long")


def _match_by_broadcast(items: DataFrame, error_percent: int) -> Column:
    index = PieceIndex.of(
        *(c.combine_chunks() for c in items.toArrow().columns), error_percent
    )
    # Broadcast plain arrays so that unpickling does not depend on the class.
    index_bc = items.sparkSession.sparkContext.broadcast(vars(index))
    matches = map_texts(
        "text", lambda texts: PieceIndex(**index_bc.value).search(texts), _MATCHES
    )
    return sort_array(matches)


def _by_join(
    texts: DataFrame, items: DataFrame, error_percent: int, block_bytes: int
) -> DataFrame:
    """Return the key and matches of each distinct text with at least one match."""

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_pieces = PieceIndex.of(
                batch["item_id"], batch["text"], error_percent
            ).pieces
            item_keys = batch["item"].take(item_pieces["item"])
            yield pa.record_batch(
                {"hash": item_pieces["hash"].view(np.int64), "item": item_keys}
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexes = (
                PieceIndex.of(*block.values.flatten(), error_percent)
                for block in batch["met"]
            )
            matches = [
                index.search(batch["text"][i : i + 1])[0]
                for i, index in enumerate(indexes)
            ]
            yield pa.record_batch(
                {"key": batch["key"], "matches": pa.array(matches, matches_type)}
            )

    matches_type = to_arrow_type(DataType.fromDDL(_MATCHES))
    keyed_items = measured(items.withColumn("item", monotonically_increasing_id()))
    pieces = measured(keyed_items.rows.mapInArrow(split_items, "hash long, item long"))
    hits = lookup_join(
        _find_candidate_windows(texts, pieces), pieces, ["hash"], "inner"
    ).select("key", "item")
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("key").orderBy("item")
    )
    candidates = measured(
        lookup_join(measured(hits.distinct()).rows, keyed_items, ["item"], "inner")
        .withColumn("block", floor(cumulative_bytes / block_bytes))
        .groupBy("key", "block")
        .agg(collect_list(struct("item_id", "text")).alias("met"))
    )
    keys = measured(candidates.rows.select("key")).join_side
    candidate_texts = (
        texts.distinct().join(keys, "key", "left_semi").join(candidates.rows, "key")
    )
    verified = candidate_texts.mapInArrow(
        verify_candidates, f"key binary, matches {_MATCHES}"
    )
    exploded = verified.select("key", explode("matches").alias("match"))
    return exploded.groupBy("key").agg(sort_array(collect_set("match")))


def _find_candidate_windows(texts: DataFrame, pieces: MaterializedTable) -> DataFrame:
    """Return ``key`` and ``hash`` of n-grams that may match a piece, so only those are shuffled."""
    bucket = shiftrightunsigned("hash", 64 - _FLAG_BITS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bucket % 64).cast("int")
    )
    sparse_bitmap = (
        pieces.rows.groupBy(shiftright(bucket, 6)).agg(bit_or(bit_mask)).toArrow()
    )
    bitmap = np.zeros(1 << _FLAG_BITS - 6, np.int64)
    bitmap[sparse_bitmap[0].to_numpy()] = sparse_bitmap[1].to_numpy()
    bitmap_bc = texts.sparkSession.sparkContext.broadcast(bitmap)

    def filter_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            words = split_normalized_words(chunk["text"])
            hashes = words.hashes()
            row_indices = words.owners()
            for width in range(1, MAX_PIECE_WORDS + 1):
                starts = window_starts(row_indices, width)
                ngram_hashes = window_hashes(hashes, width)[starts]
                buckets = hashes_to_buckets(ngram_hashes, _FLAG_BITS)
                hits = np.flatnonzero(
                    bitmap_bc.value[buckets >> 6] >> (buckets & 63) & 1
                )
                keys = chunk["key"].take(row_indices[starts[hits]])
                yield pa.record_batch(
                    {"key": keys, "hash": ngram_hashes[hits].view(np.int64)}
                )

    return measured(
        texts.mapInArrow(filter_windows, "key binary, hash long").distinct()
    ).rows
