"""Tests for reading large CSVs, archives and directories. The malformed files are synthetic."""

import csv
import gzip
import io
import os
import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from tablewright.runtime import get_checkpoint_dir
from tablewright.sources.tables import read_any
from tests.support import to_feather_bytes, rows, run, to_zip_bytes

CSV_FRAGMENTS = [*'a,,"""\n\n\r é', "\r\n", "\ufeff"]


def reference_csv_records(text):
    """Parse text with the csv module and return its records, or None if a quote is unclosed."""
    *records, last = filter(None, csv.reader(io.StringIO(f"{text}\nend", newline="")))
    return records if last == ["end"] else None


def random_bodies(n_bodies, n_fragments):
    rng = random.Random(n_fragments)
    return ["".join(rng.choices(CSV_FRAGMENTS, k=n_fragments)) for _ in range(n_bodies)]


def make_multiline_csv(n_rows):
    """Return records and their CSV text, with multiline fields that resemble CSV records."""
    rng, buffer = random.Random(1), io.StringIO()
    notes = ["plain", 'a "b"\r\nc', '7,"fake"\n' * 3, "\n", "line\n" * 900]
    records = [
        (str(n), rng.choices(notes, [50, 9, 9, 9, 1])[0] + "é") for n in range(n_rows)
    ]
    csv.writer(buffer).writerows([("A", "B"), *records])
    return records, buffer.getvalue()


def measure_peak_memory(action):
    tracemalloc.start()
    try:
        return action(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def to_parquet_bytes(columns):
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("suffix", "pack"),
    [
        ("zip", lambda name, value: to_zip_bytes(f"{name}\n{value}\n")),
        ("csv", lambda name, value: f"{name}\n{value}\n".encode()),
        ("ftr", lambda name, value: to_feather_bytes({name: [value]})),
        ("parquet", lambda name, value: to_parquet_bytes({name: [value]})),
    ],
)
def test_reads_directory_recursively_and_names_rejected_file_in_error(
    spark, tmp_path, suffix, pack
):
    (tmp_path / "sub folder").mkdir()
    names = f"a.{suffix}", f"B.{suffix.upper()}", f"sub folder/c.{suffix}"
    for name, header in zip(names, "xxy"):
        (tmp_path / name).write_bytes(pack(header, name))
    actual = read_any(spark, str(tmp_path)).select("x", "y")
    assert rows(actual) == [(None, names[2]), (names[1], None), (names[0], None)]
    (tmp_path / "sub folder" / "stray.txt").write_text("x\nmore data\n")
    with pytest.raises(Exception, match="stray.txt"):
        read_any(spark, str(tmp_path)).collect()


def test_preserves_partition_column_and_rejects_directory_of_stored_tables(
    spark, tmp_path
):
    df = spark.range(4).withColumn("part", col("id") % 2)
    df.write.partitionBy("part").parquet(str(tmp_path / "parts"))
    assert rows(read_any(spark, str(tmp_path / "parts"))) == rows(df)
    df.write.parquet(str(tmp_path / "out" / "sales" / "00000001-full"))
    with pytest.raises(ValueError, match="holds stored tables"):
        read_any(spark, str(tmp_path / "out"))
