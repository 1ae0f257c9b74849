"""Test date column detection across field orders. The malformed values are synthetic."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col

from tablewright.functions.parsing import FIELD_ORDERS, parse_date_with_format
from tablewright.plans import conventions
from tablewright.plans.conventions_sql import DATE_COLUMNS
from tablewright.plans.houses import DATE_COLUMN_NAMES, TEXT_COLUMNS
from tests.support import assert_same_table, rows, run_sql, settings, write_tables

FIELD_ORDER_BY_FORMAT = {
    "%m/%d/%y": "month_first",
    "%m-%d-%Y %I:%M %p": "month_first",
    "%b. %d, %Y": "month_first",
    "%A, %B %dth %Y": "month_first",
    "%d/%m/%Y": "day_first",
    "%d-%m-%Y": "day_first",
    " %d.%m.%y\t": "day_first",
    "%d-%b-%y": "day_first",
    "%a, %d %b %Y %H:%M:%S GMT": "day_first",
    "%Y/%m/%d": "year_first",
    "%Y-%m-%d %H:%M:%S.%f": "year_first",
    "%Y-%m-%dT%H:%M:%S-08:00": "year_first",
}
INVALID_DATES = [
    *"30.02.2021|13/13/2021|1, 2, 21|1.2.3|10.0.0.12|0000-01-01|1/2/0000|Mayor 3, 2021".split(
        "|"
    ),
    *"2021-02-15 soon|555-12-1234|20210215|２０２１-02-15|3rd/4th/2021|$1,200|".split(
        "|"
    ),
    "1" * 100_000,
]


def random_datetimes(n):
    rng = random.Random(1)
    return [
        datetime(1969, 1, 1) + timedelta(days=rng.uniform(0, 36_000)) for _ in range(n)
    ]


def test_invalid_dates_parse_to_null_for_every_field_order(spark):
    df = spark.createDataFrame(zip([*INVALID_DATES, None]), "text string")
    parsed = coalesce(
        *(parse_date_with_format(col("text"), order) for order in FIELD_ORDERS)
    )
    assert rows(df.filter(parsed.isNotNull())) == []


def test_date_column_report_matches_reference_sql(
    spark, sample_dir, odd_dir, empty_dir, tmp_path
):
    rng = random.Random(2)
    edge_cases = [*INVALID_DATES[:-1], None, "Sept 3 2020", "04/04/04"]

    def sample_date_string(timestamp, fmt):
        return (
            rng.choice(edge_cases) if rng.random() < 0.12 else timestamp.strftime(fmt)
        )

    column_formats = list(zip(TEXT_COLUMNS, FIELD_ORDER_BY_FORMAT))
    sales = [
        {name: sample_date_string(timestamp, fmt) for name, fmt in column_formats}
        | {"row_id": n}
        for n, timestamp in enumerate(random_datetimes(300))
    ]
    for data_dir in (
        empty_dir,
        odd_dir,
        write_tables(tmp_path, {"house_sales": sales}),
        sample_dir,
    ):
        actual = conventions.find_date_columns(spark, data_dir).toArrow()
        assert_same_table(actual, run_sql(DATE_COLUMNS, data_dir))
    assert set(actual.filter(actual["is_date"])["column_name"].to_pylist()) == set(
        DATE_COLUMN_NAMES
    )
