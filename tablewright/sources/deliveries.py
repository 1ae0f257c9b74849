"""Content-based format detection and deduplication of delivered files."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sha2

from tablewright.operators.joins import MaterializedTable, lookup_join, measured
from tablewright.runtime import materialize
from tablewright.sources.files import (
    infer_format_from_name,
    list_files,
    map_file_entries,
    open_file_entry,
)

# The magic bytes at the start of each binary file format.
_FORMAT_BY_MAGIC_BYTES = {
    b"PK\x03\x04": "zip",
    b"ARROW1": "feather",
    b"PAR1\x15": "parquet",
}
_READ_CHUNK_BYTES = 4 << 20


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return a folder's file table with ``file_format`` from magic bytes, or else the extension."""

    def detect_format(entry: dict) -> dict:
        with open_file_entry(entry) as source:
            header = source.read(max(map(len, _FORMAT_BY_MAGIC_BYTES)))
        matches = (
            fmt
            for magic, fmt in _FORMAT_BY_MAGIC_BYTES.items()
            if header.startswith(magic)
        )
        return {"file_format": next(matches, infer_format_from_name(entry["path"]))}

    schema = (
        "file_id long, file_name string, path string, length long, file_format string"
    )
    return materialize(
        map_file_entries(list_files(spark, folder), detect_format, schema)
    )


@dataclass(frozen=True)
class DuplicateFiles:
    """Files whose content was delivered more than once.

    Each row has ``file_id``, ``file_name``, ``first_id`` (the lowest id with the same content) and
    ``n_deliveries`` (the number of files with that content).
    """

    copies: MaterializedTable

    @classmethod
    def among(cls, files: DataFrame) -> DuplicateFiles:
        """Find duplicate files by SHA-256, ignoring null content. Only digests are shuffled."""
        digests = materialize(_compute_digests(files).dropna(subset="digest"))
        groups = digests.groupBy("digest").agg(
            F.min("file_id").alias("first_id"), count("*").alias("n_deliveries")
        )
        duplicates = lookup_join(
            digests, groups.filter("n_deliveries > 1"), ["digest"], "inner"
        )
        return cls(measured(duplicates.drop("digest")))

    def drop_from(self, files: DataFrame) -> DataFrame:
        """Deduplicate a file table by content, keeping the lowest ``file_id``."""
        duplicates = self.copies.join_side.filter("file_id != first_id")
        return files.join(duplicates.select("file_id"), "file_id", "left_anti")


def _compute_digests(files: DataFrame) -> DataFrame:
    if "path" not in files.columns:
        return files.select(
            "file_id", "file_name", sha2("file_bytes", 256).alias("digest")
        )

    def hash_file(entry: dict) -> dict:
        hasher = hashlib.sha256()
        with open_file_entry(entry) as source:
            while chunk := source.read(_READ_CHUNK_BYTES):
                hasher.update(chunk)
        return {"digest": hasher.hexdigest()}

    # A file with a unique length cannot be a duplicate, so skip reading it.
    shared_lengths = (
        files.groupBy("length").count().filter("count > 1").select("length")
    )
    candidates = lookup_join(files, shared_lengths, ["length"], "left_semi")
    return map_file_entries(
        candidates, hash_file, "file_id long, file_name string, digest string"
    )
