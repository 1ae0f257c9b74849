"""Pack tokenized documents into fixed-capacity sequences using shortest-pack-first packing.

The packing plan uses only the histogram of piece lengths (Krell et al., "Efficient Sequence
Packing without Cross-contamination", 2021), so its size depends on the capacity and not on the
corpus. Pieces are then ranked by descending length and assigned to slots by rank.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from tablewright.llm.ordering import with_prefix_sum
from tablewright.llm.tokenizing import ENCODE_BYTES, ID_TYPE, Vocabulary
from tablewright.llm.words import (
    binary_array,
    concat_bytes,
    lengths_to_offsets,
    sanitize_text,
    iter_slices,
)
from tablewright.operators.columns import column, unique_column_name
from tablewright.operators.joins import measured
from tablewright.runtime import materialize_as_parquet, create_local_df

# Maps piece length to piece count for one sequence, longest first.
Pattern = dict[int, int]

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOTS_SCHEMA = (
    "length long, first long, n long, repeats long, first_sequence long, offset long"
)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per training sequence: ``sequence_id``, ``n_tokens``, ``pieces`` and ``ids``.

    ``ids`` holds little-endian unsigned integers (16-bit if the vocabulary fits, otherwise 32-bit),
    padded to ``capacity`` unless the token count is a power of two. ``pieces`` records the document
    span at each offset. Edge cases are handled as in ``split_documents``, and empty input returns
    no sequences. Adjacent sequences have similar packing patterns, so shuffle them for training.
    """
    id_type = (
        np.dtype("<u2") if max(vocabulary.largest_id, pad_id) < 1 << 16 else ID_TYPE
    )
    split_docs = split_documents(docs, vocabulary, capacity, id_type)
    split_docs = split_docs.withColumn("piece", monotonically_increasing_id())
    pieces = materialize_as_parquet(split_docs, "pieces")
    slots = assign_sequences(pieces.drop("ids"), capacity).select(
        "piece", "sequence_id", "offset"
    )
    assigned = pieces.join(measured(slots).join_side, "piece")
    parts = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    n_tokens = col("n_tokens")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padding = lit(np.array(pad_id, id_type).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        rpad(ids, padded_length * id_type.itemsize, padding).alias("ids"),
    )


def split_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    id_type: np.dtype = ID_TYPE,
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, the bytes of an
    ``id_type`` array. Long documents are not truncated. A null or empty text yields one piece
    containing the end token. Null and duplicate document ids pass through, duplicate rows yield
    duplicate pieces, and other columns are ignored.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], ENCODE_BYTES):
                token_bytes, offsets = concat_bytes(
                    vocabulary.encode(batch["text"][row_slice])
                )
                doc_tokens = np.diff(offsets) // ID_TYPE.itemsize
                n_pieces = -(-doc_tokens // capacity)
                doc_idx = np.repeat(np.arange(len(doc_tokens)), n_pieces)
                start = (
                    np.arange(len(doc_idx)) - lengths_to_offsets(n_pieces)[doc_idx]
                ) * capacity
                length = np.minimum(doc_tokens[doc_idx] - start, capacity)
                values = np.frombuffer(token_bytes, ID_TYPE).astype(id_type, copy=False)
                ids = binary_array(
                    values, lengths_to_offsets(length) * id_type.itemsize
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "start": start,
                        "length": length,
                        "doc_tokens": doc_tokens[doc_idx],
                        "ids": ids.cast(pa.binary()),
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text")).toDF(
        "doc_id", "text"
    )
    return texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def assign_sequences(
    pieces: DataFrame,
    capacity: int = 2048,
    tiebreakers: Sequence[str] = ("doc_id", "start"),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned in
    ``tiebreakers`` order, nulls first. Existing ``sequence_id`` and ``offset`` columns are
    replaced. All columns are shuffled, so drop the token ids first.
    """
    df = measured(pieces.drop("sequence_id", "offset")).rows
    length = col("length")
    valid_length = when(length.between(1, capacity), length)
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    rank_col = unique_column_name("_rank", df)
    run_col = unique_column_name("_run", df)
    ranked, _ = with_prefix_sum(
        df, [length.desc(), *map(column, tiebreakers)], lit(1), rank_col
    )
    slots = _slot_runs(shortest_pack_first(histogram, capacity))
    # At most 3 * capacity patterns of fewer than sqrt(2 * capacity) distinct lengths each.
    runs = create_local_df(pieces.sparkSession, slots, _SLOTS_SCHEMA).select(
        struct("*").alias(run_col)
    )
    run = col(run_col)
    slot_idx = col(rank_col) - run["first"]
    in_run = (length == run["length"]) & slot_idx.between(0, run["n"] - 1)
    output_cols = {
        "sequence_id": run["first_sequence"]
        + call_function("div", slot_idx, run["repeats"]),
        "offset": run["offset"] + slot_idx % run["repeats"] * length,
    }
    return (
        ranked.join(broadcast(runs), in_run)
        .withColumns(output_cols)
        .drop(rank_col, run_col)
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return packing patterns and their sequence counts, covering the histogram exactly.

    Lengths are placed longest first, each into the packs with the most free capacity. A pattern is
    split when it has more packs than there are pieces left. Pieces that do not fit open new packs.
    """
    heap: list[tuple[int, int, Pattern, int]] = []
    insertion_order = count()

    def push(used: int, pattern: Pattern, n_packs: int) -> None:
        if used and n_packs:
            heapq.heappush(heap, (used, next(insertion_order), pattern, n_packs))

    for length, n_unassigned in sorted(histogram.items(), reverse=True):
        while n_unassigned and heap and heap[0][0] + length <= capacity:
            used, _, pattern, n_packs = heapq.heappop(heap)
            n_assigned = min(n_packs, n_unassigned)
            push(used, pattern, n_packs - n_assigned)
            push(
                used + length,
                pattern | {length: pattern.get(length, 0) + 1},
                n_assigned,
            )
            n_unassigned -= n_assigned
        per_pack = capacity // length
        n_full, remainder = divmod(n_unassigned, per_pack)
        push(per_pack * length, {length: per_pack}, n_full)
        push(remainder * length, {length: remainder}, 1)
    return [(pattern, n_packs) for _, _, pattern, n_packs in sorted(heap, reverse=True)]


def _slot_runs(patterns: list[tuple[Pattern, int]]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOTS_SCHEMA`` row per pattern and length: ``n`` pieces from rank ``first``."""
    runs, first_sequence = [], 0
    for pattern, n_packs in patterns:
        offset = 0
        for length, repeats in pattern.items():
            runs.append((length, repeats * n_packs, repeats, first_sequence, offset))
            offset += length * repeats
        first_sequence += n_packs
    first_rank = 0
    for length, n_pieces, *placement in sorted(runs, key=lambda run: -run[0]):
        yield length, first_rank, n_pieces, *placement
        first_rank += n_pieces
