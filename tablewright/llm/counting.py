"""Pre-aggregate counts within a task, so a frequent key is not shuffled once per slice."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

KEY_COUNTS = "key long, n long"

_MAX_BUFFERED_KEYS = 2_000_000


def aggregate_counts(
    key_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Sum counts by key in bounded memory, yielding partial sums as ``KEY_COUNTS`` batches."""
    buffer, n_buffered = [], 0
    for keys, counts in key_counts:
        buffer.append(pa.table({"key": keys, "n": counts}))
        n_buffered += len(keys)
        if n_buffered > _MAX_BUFFERED_KEYS:
            yield from _sum_by_key(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield from _sum_by_key(buffer)


def _sum_by_key(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    totals = (
        pa.concat_tables(tables)
        .group_by("key", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return totals.rename_columns({"n_sum": "n"}).to_batches()
