"""Input table readers. Named tables are stored in the data directory as ``<name>.parquet``."""

from __future__ import annotations

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources import folders
from tablewright.sources.csv_files import read_csv
from tablewright.sources.feather import read_feather
from tablewright.sources.files import UNKNOWN_FORMAT, list_files_by_format
from tablewright.sources.stored import VERSION_NAME_PATTERN, StoredTable, read_stored
from tablewright.sources.zipped_csv import read_zipped_csv

_READERS = {
    "stored": read_stored,
    "feather": read_feather,
    "zip": read_zipped_csv,
    "csv": read_csv,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_any(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table, or a file or folder of Feather, zipped CSV, CSV or Parquet."""
    return _READERS.get(detect_format(spark, path), _read_parquet)(spark, path)


def detect_format(spark: SparkSession, path: str) -> str:
    """Detect the format of ``path`` from file names. Reject mixed formats to avoid a partial read.

    Files without a known extension are treated as Parquet, since some writers omit it.
    """
    if StoredTable(spark, path).exists():
        return "stored"
    files_by_format = list_files_by_format(spark, path)
    if files_by_format.keys() <= {"parquet", UNKNOWN_FORMAT}:
        return "parquet"
    if len(files_by_format) > 1:
        examples = " and ".join(names[0] for names in files_by_format.values())
        raise ValueError(
            f"{path} mixes {' and '.join(files_by_format)} files, such as {examples}; "
            "keep one format per folder, or consolidate it"
        )
    return next(iter(files_by_format))


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, recursively unless partitioned, as Spark skips non-partition subfolders."""
    depth = len(PurePosixPath(folders.qualify_path(spark, path)).parts)
    names = (
        name for files in list_files_by_format(spark, path).values() for name in files
    )
    subdirs = {PurePosixPath(name).parts[depth:-1] for name in names}
    if any(
        VERSION_NAME_PATTERN.fullmatch(folder) for parts in subdirs for folder in parts
    ):
        raise ValueError(
            f"{path} holds stored tables or unfinished writes; name one whole table"
        )
    is_partitioned = all(
        parts and all("=" in name for name in parts) for parts in subdirs
    )
    return spark.read.parquet(
        path, mergeSchema=True, recursiveFileLookup=not is_partitioned
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Create a streaming DataFrame from a Parquet folder or a single Parquet file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if folders.is_file(spark, path):
        # The file source rejects a plain file path, but accepts a glob matching only that file.
        parent, _, name = folders.qualify_path(spark, path).rpartition("/")
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)
