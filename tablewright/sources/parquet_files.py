"""Read delivered Parquet files as strings, tolerating corrupt files and conflicting schemas.

Spark's built-in reader fails in both cases. Here each file is read with its own schema, and the
row groups of large files are distributed across tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, sort_array, when
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.operators.columns import column
from tablewright.operators.joins import lookup_join, measured
from tablewright.runtime import materialize, materialize_as_parquet
from tablewright.sources.feather import as_text, other_columns
from tablewright.sources.files import (
    entries,
    is_transient_error,
    map_file_entries,
    merged,
    open_file_entry,
)

_BYTES_PER_TASK = 32 << 20
_ROWS_PER_BATCH = 10_000
_FOOTER_SCHEMA = (
    "file_id long, file_name string, path string, length long, problem string, layout string, "
    "names array<string>, row_groups array<struct<group_no int, n_before long>>"
)
_INTEGER_PATTERN = r"^-?\d{1,19}\z"
_STRING_MAP_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_KEY_FIELDS = {"file_id": pa.int64(), "record_no": pa.int64()}


def read_footers(files: DataFrame) -> DataFrame:
    """Add each file's column ``names``, schema (``layout``) and ``row_groups``.

    ``problem`` is set for files whose footer cannot be read.
    """

    def read_footer(entry: dict) -> dict:
        try:
            with open_file_entry(entry) as source:
                reader = pq.ParquetFile(source)
                group_indices = range(reader.num_row_groups)
                row_counts = (
                    reader.metadata.row_group(i).num_rows for i in group_indices
                )
                row_groups = list(zip(group_indices, accumulate(row_counts, initial=0)))
                schema = reader.schema_arrow
                schema_repr = repr([(field.name, str(field.type)) for field in schema])
                return {
                    "names": schema.names,
                    "layout": schema_repr,
                    "row_groups": row_groups,
                }
        except (pa.ArrowException, OSError, ValueError) as error:
            if is_transient_error(error, entry):
                raise
            return {"problem": "damaged", "names": [], "row_groups": []}

    return materialize(map_file_entries(files, read_footer, _FOOTER_SCHEMA))


def scan_parquet(
    footers: DataFrame, columns: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Scan the files from ``read_footers`` and return the valid records and the corrupt files.

    Each record has a ``file_id``, a 1-based ``record_no`` and the target columns of ``columns``,
    which maps source to target names. If several sources share a target, the first present is used.
    Remaining columns go into the ``other_text`` and ``other_values`` maps. A file with any
    unreadable row group contributes no records.
    """
    fields = _RECORD_KEY_FIELDS | dict.fromkeys(columns.values(), pa.string())
    schema = pa.schema(
        fields | {"other_text": _STRING_MAP_TYPE, "other_values": _STRING_MAP_TYPE}
    )
    records = _map_row_groups(footers, partial(_extract_records, columns), schema)
    failed_ids = materialize(
        records.where("record_no IS NULL").select("file_id").distinct()
    )
    corrupt_files = footers.dropna(subset="problem").union(
        footers.join(failed_ids, "file_id", "left_semi")
    )
    return lookup_join(records, failed_ids, ["file_id"], "left_anti"), corrupt_files


def filter_files_with_unique_ids(
    footers: DataFrame, id_col: str, existing: DataFrame | None
) -> DataFrame:
    """Return the files from ``read_footers`` that are fully readable and unique on ``id_col``.

    Every id must be an integer that appears once in its file, is absent from ``existing``, and is
    absent from every readable file with all-integer ids whose name sorts earlier. Only the ids are
    shuffled, and they are pre-aggregated to find the first file containing each.
    """
    schema = pa.schema({"file_id": pa.int64(), "id": pa.string()})
    raw_ids = _map_row_groups(footers, partial(_extract_ids, id_col), schema)
    ids = raw_ids.withColumn(
        "id", when(col("id").rlike(_INTEGER_PATTERN), col("id")).try_cast("long")
    )
    invalid_files = ids.where("id IS NULL").select("file_id").distinct()
    candidates = measured(footers.join(invalid_files, "file_id", "left_anti"))

    occurrences = lookup_join(ids, candidates, ["file_id"], "inner").select(
        "id", "file_name"
    )
    if existing is not None:
        occurrences = occurrences.union(
            existing.select(column(id_col).cast("long"), lit(""))
        )
    occurrences = materialize(occurrences.groupBy("id", "file_name").count())
    id_stats = occurrences.groupBy("id").agg(
        F.min("file_name").alias("first"), F.sum("count").alias("n")
    )
    duplicates = lookup_join(occurrences, id_stats.where("n > 1"), ["id"], "inner")
    rejected = (
        duplicates.where("file_name != first OR count > 1")
        .select("file_name")
        .distinct()
    )
    return materialize(candidates.rows.join(rejected, "file_name", "left_anti"))


def read_by_schema(footers: DataFrame) -> list[DataFrame]:
    """Read valid files with their native types, returning one DataFrame per distinct schema."""
    groups = (
        footers.groupBy("layout").agg(sort_array(collect_list("path"))).drop("layout")
    )
    return [
        footers.sparkSession.read.parquet(*paths)
        for (paths,) in sorted(groups.collect())
    ]


def _map_row_groups(
    footers: DataFrame, convert: Callable, schema: pa.Schema
) -> DataFrame:
    """Call ``convert`` with each batch and its first record number, and materialize the result.

    An unreadable row group produces a row that is null except for its ``file_id``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in entries(batches):
            try:
                yield from _convert_row_group(group, convert, schema)
            except (pa.ArrowException, OSError, ValueError) as error:
                if is_transient_error(error, group):
                    raise
                yield pa.RecordBatch.from_pylist(
                    [{"file_id": group["file_id"]}], schema
                )

    parallelism = footers.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        (footers.agg(F.sum("length")).first()[0] or 0) // _BYTES_PER_TASK, parallelism
    )
    groups = footers.select("file_id", "path", inline("row_groups")).repartition(
        n_tasks
    )
    records = groups.mapInArrow(
        lambda batches: merged(read(batches)), from_arrow_schema(schema)
    )
    return materialize_as_parquet(records, "records")


def _convert_row_group(
    group: dict, convert: Callable, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    first_record_no = group["n_before"] + 1
    with open_file_entry(group) as source:
        reader = pq.ParquetFile(source, page_checksum_verification=True)
        for batch in reader.iter_batches(
            _ROWS_PER_BATCH, [group["group_no"]], use_threads=False
        ):
            batch.validate(full=True)
            n = len(batch)
            values = convert(batch, first_record_no) | {
                "file_id": pa.repeat(group["file_id"], n)
            }
            yield pa.record_batch(
                [values.get(f.name, pa.nulls(n, f.type)) for f in schema], schema
            )
            first_record_no += n


def _extract_records(
    columns: Mapping[str, str], batch: pa.RecordBatch, first: int
) -> dict[str, pa.Array]:
    names = batch.schema.names
    source_cols = {
        target: src for src, target in reversed(columns.items()) if src in names
    }
    values = {
        target: as_text(batch[names.index(src)]) for target, src in source_cols.items()
    }
    record_numbers = {"record_no": pa.arange(first, first + len(batch))}
    return values | other_columns(batch, source_cols.values()) | record_numbers


def _extract_ids(
    id_col: str, batch: pa.RecordBatch, _first: int
) -> dict[str, pa.Array]:
    return {"id": as_text(batch[batch.schema.names.index(id_col)])}
