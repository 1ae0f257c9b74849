"""File tables and helpers for reading and writing files on executors.

A file table has ``file_id``, ``file_name`` and either ``file_bytes`` or ``path`` and ``length``.
Files referenced by path are opened on the executor, avoiding Spark's 2 GB limit on a single value.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

UNKNOWN_FORMAT = "unknown"
CODEC_BY_SUFFIX = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}

_SUFFIXES_BY_FORMAT = {
    "feather": (".feather", ".ftr", ".arrow"),
    "zip": (".zip",),
    "csv": (".csv", *(f".csv{suffix}" for suffix in CODEC_BY_SUFFIX)),
    "parquet": (".parquet",),
    UNKNOWN_FORMAT: ("",),
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_MAX_FILE_AGE = "36500d"
_MERGED_BYTES = 4 << 20
_MERGED_BATCHES = 500


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``path`` recursively as a file table. Ids are path hashes, stable as files are added.

    All readers start from this listing. It excludes only the files Spark ignores: empty files and
    those whose names begin with a dot or an underscore.
    """
    return _to_file_table(spark.read.load(path, "binaryFile", recursiveFileLookup=True))


def watch_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of ``list_files``. Files must land atomically, e.g. by renaming.

    File age is ignored, since copying or moving a file often preserves its modification time.
    """
    options = {"recursiveFileLookup": True, "maxFileAge": _MAX_FILE_AGE}
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    return _to_file_table(
        spark.readStream.load(path, "binaryFile", _BINARY_FILE_SCHEMA, **options)
    )


def infer_format_from_name(name: str) -> str:
    """Infer a file's format from its extension, ignoring case."""
    return next(
        fmt
        for fmt, suffixes in _SUFFIXES_BY_FORMAT.items()
        if name.lower().endswith(suffixes)
    )


def list_files_by_format(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group the sorted file paths under ``path`` by format, omitting formats with no files."""
    files_by_format = {fmt: [] for fmt in _SUFFIXES_BY_FORMAT}
    for name in sorted(map(unquote, list_files(spark, path).inputFiles())):
        files_by_format[infer_format_from_name(name)].append(name)
    return {fmt: names for fmt, names in files_by_format.items() if names}


def map_file_entries(
    files: DataFrame, func: Callable[[dict], dict], schema: str
) -> DataFrame:
    """Update each file table row with the fields returned by ``func`` and project to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_entry(entry: dict) -> dict:
        return {name: entry.get(name) for name in arrow_schema.names} | func(entry)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(map_entry, entries([batch]))), arrow_schema
            )

    return files.mapInArrow(map_batches, schema)


def deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Rename duplicate columns to ``<name>.1``, ``<name>.2`` and so on."""
    names: dict[str, None] = {}
    for original_name in header:
        name, suffix = original_name, 0
        while name in names:
            suffix += 1
            name = f"{original_name}.{suffix}"
        names[name] = None
    return list(names)


def to_map_array(columns: dict[str, pa.Array], n_rows: int) -> pa.MapArray:
    """Pack string columns into one map per row, keyed by column name."""
    row_idx, col_idx = np.divmod(np.arange(n_rows * len(columns)), len(columns))
    keys = pa.array(list(columns)).take(col_idx)
    values = pa.concat_arrays(list(columns.values())).take(col_idx * n_rows + row_idx)
    return pa.MapArray.from_arrays(np.arange(n_rows + 1) * len(columns), keys, values)


def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield file table rows as dicts, copying them out of Arrow memory one at a time."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce small record batches, since each batch sent to Spark has a fixed overhead."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.get_total_buffer_size()
        if n_bytes >= _MERGED_BYTES or len(buffer) >= _MERGED_BATCHES:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def open_file_entry(entry: dict) -> pa.NativeFile | None:
    """Open a file table entry for random access, or return None if it has no path or bytes."""
    if entry.get("path") is not None:
        file_system, path = _resolve_uri(entry["path"])
        return file_system.open_input_file(path)
    return (
        None
        if entry.get("file_bytes") is None
        else pa.BufferReader(entry["file_bytes"])
    )


def is_transient_error(error: Exception, entry: dict) -> bool:
    """Return whether ``error`` is a storage or memory failure that warrants a task retry.

    Decoders also raise ``OSError`` for corrupt content, but without an ``errno``.
    """
    is_storage_error = (
        "path" in entry and isinstance(error, OSError) and error.errno is not None
    )
    return is_storage_error or isinstance(error, MemoryError)


@contextmanager
def whole_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write atomically, using a hidden temp file that readers skip and renaming it on success."""
    file_system, path = _resolve_uri(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent_dir)
    stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def _to_file_table(listing: DataFrame) -> DataFrame:
    return listing.select(
        xxhash64("path").alias("file_id"),
        col("path").alias("file_name"),
        "path",
        "length",
    )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe="/:@") if ":/" in uri else uri)
