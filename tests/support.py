"""Helpers to build input tables and to compare results."""

import io
import math
import zipfile
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import feather

from tablewright.cli import main
from tablewright.plans.houses import TEXT_COLUMNS
from tablewright.plans.houses_sql import WITH_SALES

_ID = pa.int64()
_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_SALE_FIELDS = dict.fromkeys(TEXT_COLUMNS, _TEXT)
_SERIES_DAY_FIELDS = {"store_id": _ID, "item_id": _ID, "sale_date": pa.date32()}

SCHEMAS = {
    "house_sales": {"row_id": _ID, **_SALE_FIELDS},
    "house_rescrapes": {
        "scrape_id": _ID,
        "row_id": _ID,
        "scraped_at": _INSTANT,
        **_SALE_FIELDS,
    },
    "house_listings": {
        "listing_id": _ID,
        **{n: _TEXT for n in _SALE_FIELDS if n != "sold_price"},
    },
    "price_estimates": {
        "estimate_id": _ID,
        "row_id": _ID,
        "model_name": _TEXT,
        "log_price": pa.float64(),
        "issued_at": _INSTANT,
    },
    "house_zips": {
        "archive_id": _ID,
        "file_name": _TEXT,
        "packed_at": _INSTANT,
        "file_bytes": pa.binary(),
    },
    "house_feathers": {"file_id": _ID, "file_name": _TEXT, "file_bytes": pa.binary()},
    "demand_history": {**_SERIES_DAY_FIELDS, "units": _ID, "loaded_at": _INSTANT},
    "demand_requests": {"request_id": _ID, **_SERIES_DAY_FIELDS},
    "demand_csvs": {"file_id": _ID, "file_name": _TEXT, "body": _TEXT},
}


def to_arrow_table(name, rows):
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def write_tables(data_dir, tables):
    """Write every table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def to_zip_bytes(*members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, member in enumerate(members):
            archive.writestr(f"part{index}.csv", member)
    return buffer.getvalue()


def to_feather_bytes(columns, **options):
    buffer = io.BytesIO()
    feather.write_feather(pa.table(columns), buffer, **options)
    return buffer.getvalue()


def run(*args):
    """Run a CLI command and return its exit code."""
    return main(list(map(str, args)))


def selected_queries(request):
    """Return the distinct ``query`` parameters of the requesting module's selected tests."""
    tests = [test for test in request.session.items if test.module is request.module]
    queries = [
        test.callspec.params.get("query") for test in tests if hasattr(test, "callspec")
    ]
    return list(dict.fromkeys(filter(None, queries)))


def run_queries(spark, data_dir, queries):
    """Map each query to a completed future holding its Arrow table.

    Queries run concurrently because small jobs underutilize the cores.
    """
    with ThreadPoolExecutor(4) as pool:
        return {
            q: pool.submit(lambda q=q: q(spark, data_dir).toArrow()) for q in queries
        }


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        # This optimizer fails on date expressions over an all-null column.
        connection.sql("SET disabled_optimizers = 'statistics_propagation'")
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def load_prepared_sales(data_dir, cte_name):
    """Query the cleaned recipe's ``labelled``, ``split``, ``train`` or ``test`` rows in DuckDB."""
    return run_sql(
        f"{WITH_SALES} FROM {cte_name} ORDER BY row_id", data_dir
    ).to_pandas()


def rows(df):
    """Collect a DataFrame's rows as tuples, sorted by value for deterministic comparison."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def root_mean_square(errors):
    return math.sqrt((errors**2).mean())


def assert_same_table(actual, expected):
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if field.type != pa.float64()
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        for index, (a, b) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            are_doubles = isinstance(a, float) and isinstance(b, float)
            matches = (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10)
                if are_doubles
                else a == b
            )
            assert (
                matches
            ), f"{name}: {a!r} is not {b!r} in {expected.slice(index, 1).to_pylist()}"


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _sort_key(row):
    return [(value is not None, value) for value in row]
