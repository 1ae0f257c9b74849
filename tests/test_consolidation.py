"""Test consolidation of all sources into one table. The corrupt files are synthetic."""

import csv
import io
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import feather

from tablewright.operators.joins import BROADCAST_BYTES_SETTING
from tablewright.plans import consolidation
from tablewright.sources.stored import read_stored
from tests.support import (
    to_feather_bytes,
    rows,
    run,
    settings,
    write_tables,
    to_zip_bytes,
)

OUTPUT_COLUMNS = ["home_id", "sold_price", "sold_on", "annual_tax_amount"]


@pytest.fixture(scope="module")
def clashing_dir(tmp_path_factory):
    """Write inputs with duplicate files and headers that collide with columns or each other."""
    archive = to_zip_bytes(
        'Id,Pool,pool,zip,row_id,a.b`,\nH1,yes,no,1,2,3,4\n1,2,3,4,5,6,7,8\n,NA,"x"\n'
    )
    non_string_columns = {"Id": [7, 8], "n": [[1], []]}
    export = to_feather_bytes(
        {"Sold Price": ["", None], "Pool": ["nan", None], **non_string_columns}
    )
    zips = [
        archive,
        None,
        to_zip_bytes("Sold On,Émile\n2/3/21,é\n"),
        archive,
        None,
        b"junk",
        b"junk",
        archive,
    ]
    feathers = [
        export,
        to_feather_bytes({"Bedrooms": [3]}),
        export[:-9],
        export,
        to_feather_bytes({"n": ["x"]}),
    ]
    tables = {
        "house_sales": [{"row_id": -5, "pool": "yes"}, {"row_id": 9}],
        "house_zips": [
            {"archive_id": 9 - n, "file_bytes": b} for n, b in enumerate(zips)
        ],
        "house_feathers": [
            {"file_id": n + 2, "file_bytes": b} for n, b in enumerate(feathers)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("clashing"), tables)


def test_consolidate_merges_mixed_formats_reports_rejects_and_feeds_training(
    spark, odd_dir, tmp_path
):
    input_dir = tmp_path / "deliveries"
    output_dir = tmp_path / "out"
    (input_dir / "later").mkdir(parents=True)
    csv_text = "Id,Sold Price,Sold On,Agent\nA,$1000000,2021-02-20,Kim\n1,2,3,4,5\n"
    files = {
        "a.zip": to_zip_bytes(csv_text),
        "later/B.CSV": csv_text.replace("A,", "B,").encode(),
        "c.ftr": to_feather_bytes({"Id": ["C"], "Floors": [2]}),
        "broken.zip": b"made-up damage",
        "notes.txt": b"Call Kim",
    }
    files["later/renamed.bin"] = files["a.zip"]
    for name, content in files.items():
        (input_dir / name).write_bytes(content)
    scrape = pq.read_table(f"{odd_dir}/house_sales.parquet")
    for name in ("scrape.parquet", "later/scrape again"):
        pq.write_table(scrape, input_dir / name)

    assert run("consolidate", input_dir, output_dir) == 0
    sales, rejected_df = (
        read_stored(spark, f"{output_dir}/{name}") for name in ("sales", "left_out")
    )
    assert sales.select("row_id").distinct().count() == sales.count() == len(scrape) + 3
    delivered_df = sales.filter("source_name != 'scrape'")
    assert rows(
        delivered_df.select("home_id", "source_name", "n_deliveries", "Agent", "Floors")
    ) == [
        ("A", "zip", 2, "Kim", None),
        ("B", "csv", 1, "Kim", None),
        ("C", "feather", 1, None, "2"),
    ]
    assert rows(rejected_df.select("source_name", "record_no", "reason")) == [
        ("csv", 2, "too_many_fields"),
        ("scrape", 0, "resent"),
        ("unknown", 0, "unknown_format"),
        ("zip", 0, "damaged"),
        ("zip", 0, "resent"),
        ("zip", 2, "too_many_fields"),
    ]

    assert run("clean", output_dir / "sales", tmp_path / "cleaned") == 0
    assert run("train", output_dir / "sales", tmp_path / "runs") == 0
    predictions = spark.read.parquet(
        str(next((tmp_path / "runs").iterdir()) / "predictions")
    )
    assert rows(predictions.join(delivered_df, "row_id").select("home_id")) == [
        ("A",),
        ("B",),
    ]


def test_parquet_ingestion_handles_missing_ids_mixed_types_and_corrupt_files(
    spark, tmp_path
):
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()
    numeric_table = pa.table(
        {"Id": range(50), "Sold Price": [1500.5] * 50, "Floors": range(50)}
    )
    pq.write_table(
        numeric_table,
        input_dir / "typed.parquet",
        row_group_size=7,
        write_page_checksum=True,
    )
    colliding_columns = {
        "home_id": ["x"],
        "sold_price": ["$1"],
        "Sold Price": ["$2"],
        "Agent": ["Kim"],
    }
    pq.write_table(pa.table(colliding_columns), input_dir / "named.parquet")
    file_bytes = (input_dir / "typed.parquet").read_bytes()
    (input_dir / "again.parquet").write_bytes(file_bytes)
    (input_dir / "cut.parquet").write_bytes(file_bytes[:-20])
    offset = (
        pq.read_metadata(input_dir / "typed.parquet")
        .row_group(3)
        .column(0)
        .data_page_offset
    )
    (input_dir / "holed.parquet").write_bytes(
        file_bytes[:offset] + bytes(40) + file_bytes[offset + 40 :]
    )

    result = consolidation.consolidate_folder(
        spark, str(input_dir), str(tmp_path / "out")
    )
    columns = (
        "record_no",
        "n_deliveries",
        "home_id",
        "sold_price",
        "sold_price_",
        "Floors",
        "Agent",
    )
    expected = {(n + 1, 2, str(n), "1500.5", None, str(n), None) for n in range(50)}
    expected.add((1, 1, "x", "$2", "$1", None, "Kim"))
    assert set(rows(result.sales.select(*columns))) == expected
    assert (
        result.sales.select("row_id").distinct().count() == result.sales.count() == 51
    )
    assert rows(result.left_out.select("reason")) == [
        ("damaged",),
        ("damaged",),
        ("resent",),
    ]


@pytest.mark.parametrize(
    "limit", [{}, {BROADCAST_BYTES_SETTING: "0"}], ids=["small", "shuffled"]
)
def test_scrape_row_ids_are_preserved_only_if_valid_and_unique(spark, tmp_path, limit):
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()
    tables = {
        "a": {
            "row_id": [1, 2],
            "home_id": ["a1", "a2"],
            "Floors": [1, 2],
            "Age": [5, 6],
        },
        "b": {"row_id": ["3"], "Id": ["b3"], "sold_price": [900], "Floors": ["two"]},
        "clashing": {"row_id": [2, 4], "home_id": ["c2", "c4"]},
        "gappy": {"row_id": [5, None], "home_id": ["g5", "g"]},
        "holed": {"row_id": range(8, 58), "home_id": ["h"] * 50},
        "later": {"row_id": [8], "home_id": ["l8"]},
        "repeating": {"row_id": [6, 6], "home_id": ["r6", "s6"]},
        "taken": {"row_id": [7], "home_id": ["t7"]},
    }
    tables |= {f"{name} again": tables[name] for name in ("a", "clashing")}
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), input_dir / name, row_group_size=7)
    file_bytes = (input_dir / "holed").read_bytes()
    offset = (
        pq.read_metadata(input_dir / "holed").row_group(3).column(1).data_page_offset
    )
    (input_dir / "holed").write_bytes(
        file_bytes[:offset] + bytes(20) + file_bytes[offset + 20 :]
    )

    scrape_df = spark.createDataFrame([(7, "z7")], "row_id long, home_id string")
    with settings(spark, limit):
        result = consolidation.consolidate_folder(
            spark, str(input_dir), f"{tmp_path}/out", scrape_df
        )
    scraped_sales = result.sales.filter("source_name = 'scrape'")
    assert rows(
        scraped_sales.select("row_id", "home_id", "sold_price", "Floors", "Age")
    ) == [
        (1, "a1", None, "1", 5),
        (2, "a2", None, "2", 6),
        (3, "b3", "900", "two", None),
        (7, "z7", None, None, None),
        (8, "l8", None, None, None),
    ]
    assert rows(
        result.sales.filter("row_id < 0").select("home_id", "row_id_", "n_deliveries")
    ) == [
        ("c2", "2", 2),
        ("c4", "4", 2),
        ("g", None, 1),
        ("g5", "5", 1),
        ("r6", "6", 1),
        ("s6", "6", 1),
        ("t7", "7", 1),
    ]
    assert (
        result.sales.select("row_id").distinct().count() == result.sales.count() == 12
    )
    expected_reasons = [
        ("parquet", "damaged"),
        ("parquet", "resent"),
        ("scrape", "resent"),
    ]
    assert rows(result.left_out.select("source_name", "reason")) == expected_reasons
