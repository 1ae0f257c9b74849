"""Versioned Parquet tables that prevent partial or duplicate output when a job fails or is rerun.

``mode("overwrite")`` deletes the old table before the new one exists. Instead, every write goes to
a new numbered subfolder, and readers use only those with Spark's ``_SUCCESS`` marker.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.operators.columns import column, union_all
from tablewright.operators.ranking import get_latest_rows
from tablewright.runtime import map_concurrently
from tablewright.sources import folders

VERSION_NAME_PATTERN = re.compile(r"(\d{8})-(full|changes|merged)")


@dataclass(frozen=True)
class StoredTable:
    """A single-writer, merge-on-read table: the latest full snapshot plus subsequent deltas.

    ``upsert`` requires non-null ``keys``, records them for readers, and writes only the changed
    rows. Once ``max_changes`` deltas accumulate they are compacted into one, or into a new snapshot
    if their total size has reached ``rewrite_share`` of the current snapshot's size.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    max_changes: int = 16
    rewrite_share: float = 0.25

    def exists(self) -> bool:
        return bool(self.live_folders())

    def read(self) -> DataFrame:
        live_dirs = self.live_folders()
        if not live_dirs:
            raise FileNotFoundError(f"No finished table at {self.path}")
        snapshot = self.spark.read.parquet(live_dirs[0])
        if len(live_dirs) == 1:
            return snapshot
        cols = list(map(column, snapshot.columns))
        unchanged = snapshot.join(
            self._changes(live_dirs), self._keys(), "left_anti"
        ).select(cols)
        return unchanged.union(
            self._newest(live_dirs).filter(~col("_removed")).select(cols)
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the newly written snapshot."""
        return self.spark.read.schema(df.schema).parquet(self._write(df, "full"))

    def upsert(self, df: DataFrame, remove: Column | None = None) -> None:
        """Upsert ``df``, which must have one row per key, deleting rows that match ``remove``."""
        changes = df.withColumn("_removed", lit(False) if remove is None else remove)
        if not folders.exists(self.spark, self._keys_path):
            folders.write_json(self.spark, self._keys_path, self._keys())
        live_dirs = self.live_folders()
        if not live_dirs:
            self.replace(changes.filter(~col("_removed")).drop("_removed"))
            return
        live_dirs.append(self._write(changes, "changes"))
        if len(live_dirs) > self.max_changes:
            snapshot_bytes, *delta_bytes = (
                folders.get_folder_size(self.spark, folder) for folder in live_dirs
            )
            if sum(delta_bytes) >= self.rewrite_share * snapshot_bytes:
                self.replace(self.read())
            else:
                self._write(self._newest(live_dirs), "merged")

    def live_folders(self) -> list[str]:
        """Return the current snapshot and delta folders. Older ones can be deleted once unused."""
        live_dirs, is_merged = [], False
        for version in reversed(self._versions()):
            folder = f"{self.path}/{version[0]}"
            kind = version[2]
            if (
                is_merged
                and kind != "full"
                or not folders.exists(self.spark, f"{folder}/_SUCCESS")
            ):
                continue
            live_dirs.insert(0, folder)
            if kind == "full":
                return live_dirs
            is_merged = kind == "merged"
        return []

    @property
    def _keys_path(self) -> str:
        return f"{self.path}/keys.json"

    def _keys(self) -> list[str]:
        if not self.keys and not folders.exists(self.spark, self._keys_path):
            raise ValueError(
                f"{self.path} records no keys, so upserts need them to be given"
            )
        return list(self.keys or folders.read_json(self.spark, self._keys_path))

    def _changes(self, live_dirs: list[str]) -> DataFrame:
        schema = (
            self.spark.read.parquet(live_dirs[0])
            .withColumn("_removed", lit(False))
            .schema
        )
        return union_all(
            self.spark.read.schema(schema)
            .parquet(folder)
            .withColumn("_version", lit(version))
            for version, folder in enumerate(live_dirs[1:])
        )

    def _newest(self, live_dirs: list[str]) -> DataFrame:
        """Return the latest change for each key."""
        changes = self._changes(live_dirs)
        latest = (
            changes
            if len(live_dirs) == 2
            else get_latest_rows(changes, self._keys(), ["_version"])
        )
        return latest.drop("_version")

    def _versions(self) -> list[re.Match]:
        names = folders.list_names(self.spark, self.path)
        return [match for match in map(VERSION_NAME_PATTERN.fullmatch, names) if match]

    def _write(self, df: DataFrame, kind: str) -> str:
        next_version = (
            max((int(version[1]) for version in self._versions()), default=0) + 1
        )
        folder = f"{self.path}/{next_version:08d}-{kind}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(folder)
        return folder


def store_tables(out_dir: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace the named tables under ``out_dir`` concurrently and return the new snapshots."""
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str) -> DataFrame:
        return StoredTable(spark, f"{out_dir}/{name}").replace(tables[name])

    return dict(zip(tables, map_concurrently(spark, write_table, tables)))


def read_stored(spark: SparkSession, path: str, keys: Sequence[str] = ()) -> DataFrame:
    """Read the current rows of the ``StoredTable`` at ``path``."""
    return StoredTable(spark, path, keys).read()
