"""Tests for readers and writers. The malformed files are synthetic."""

import csv
import io
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import isnull
from tablewright.sources.stored import StoredTable, read_stored
from tablewright.sources.tables import read_any
from tests.support import rows, settings, to_zip_bytes

EDGE_CASE_CSV = (
    '\ufeffB,extra,A\r\n\r\n007,x,"two\r\nlines, ""quoted"" \\"\n'
    '"NA",x, NA\nshort\n1,2,3,4\n\n"",,庭\na"b,x,"c"d'
)
EDGE_CASE_RECORDS = [
    (1, 'two\r\nlines, "quoted" \\', "007"),
    (2, " NA", None),
    (3, None, "short"),
    (5, "庭", None),
    (6, "cd", 'a"b'),
]


def flip_byte(content, offset):
    return content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :]


def test_merges_schemas_of_archives_with_different_headers(spark, tmp_path):
    (tmp_path / "a.zip").write_bytes(to_zip_bytes("Id,Zip\n1,01\n"))
    (tmp_path / "b.zip").write_bytes(to_zip_bytes("Id,Sold Price,Zip,Id\n2,$5,02,x\n"))
    df = read_any(spark, str(tmp_path))
    assert df.columns == ["Id", "Zip", "Sold Price", "Id.1"]
    assert rows(df) == [("1", "01", None, None), ("2", "02", "$5", "x")]
    (tmp_path / "c.csv").write_text("Id\n3\n")
    with pytest.raises(ValueError, match="mixes zip and csv"):
        read_any(spark, str(tmp_path))


@pytest.mark.parametrize("note", ["one, line", "two,\nlines"])
def test_csv_preserves_quoted_newlines_and_rejects_extra_fields(spark, tmp_path, note):
    (tmp_path / "t.csv").write_text(f'a,b\n1,"{note}"\n"x,y,z"\n5" nail,6\n')
    expected = [("1", note), ('5" nail', "6"), ("x,y,z", None)]
    assert rows(read_any(spark, str(tmp_path))) == expected
    (tmp_path / "u.csv").write_text("a,b\n1,2,,3\n")
    with pytest.raises(SparkRuntimeException, match="more fields than the header: 1,2"):
        read_any(spark, str(tmp_path)).select("a").collect()


@pytest.mark.parametrize(("rewrite_share", "n_full"), [(0.25, 2), (100, 1)])
def test_upserts_match_reference_dict_across_compactions(
    spark, tmp_path, rewrite_share, n_full
):
    table, expected = StoredTable(spark, str(tmp_path), ["key"], 3, rewrite_share), {}
    for step in range(6):
        changes = {
            key: None if (key + step) % 4 == 0 else step
            for key in range(step, step + 4)
        }
        table.upsert(
            spark.createDataFrame(changes.items(), "key int, v int"), isnull("v")
        )
        expected = {key: v for key, v in (expected | changes).items() if v is not None}
        assert rows(read_stored(spark, str(tmp_path), ["key"])) == sorted(
            expected.items()
        )
        assert len(table.live_folders()) <= 3
    assert len(list(tmp_path.glob("*-full"))) == n_full
    assert rows(read_any(spark, str(tmp_path))) == sorted(expected.items())
    with pytest.raises(ValueError, match="records no keys"):
        StoredTable(spark, str(tmp_path / "other")).upsert(spark.range(1))


def test_failed_write_leaves_existing_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), ["id"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    failing_df = spark.range(50).selectExpr(
        "if(id < 49, id, raise_error('stop')) AS id"
    )
    for write in (table.replace, table.upsert):
        with pytest.raises(SparkRuntimeException, match="stop"):
            write(failing_df)
        assert table.read().count() == 3
    assert table.replace(spark.range(5)).count() == table.read().count() == 5
    assert Path(tmp_path, "t", "00000001-full", "_SUCCESS").exists()
