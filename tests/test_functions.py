"""Test parsing of scraped text and other column functions. The malformed values are synthetic."""

import math
import random
import re
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, avg, col, corr, struct, variance

from tablewright.functions import parsing, text
from tablewright.functions.dates import date_parts, week_start, year_month
from tablewright.functions.draws import poisson_count, uniform_draw
from tests.support import settings

INVALID = object()

PARSE_CASES = {
    "number": {
        "1e3": 1000.0,
        " 12\t\r\n": 12.0,
        "+.5": 0.5,
        "-3.": -3.0,
        "NaN": None,
        "": None,
        None: None,
        "1d": INVALID,
        "1_000": INVALID,
        "0x10": INVALID,
        "Infinity": INVALID,
        "1e999": INVALID,
        "\x0c1": INVALID,
        "４": INVALID,
        ".": INVALID,
    },
    "money": {
        "$1,250,000": 1250000.0,
        "$12.50": 12.5,
        "-$500": 500.0,
        "$100-$200": 100200.0,
        "1e-2": 100.0,
        "--": None,
        "$,": None,
        " ": None,
        "-nan": None,
        "$1.2M": INVALID,
        "$ 1 0": INVALID,
    },
    "area": {
        "1,200 sqft": 1200.0,
        "1200": 1200.0,
        "0.25 Acres": 10890.0,
        "1,000.5 Acres": 43581780.0,
        "-300 sqft": -300.0,
        "": None,
        "nan sqft": None,
        "2 acres": INVALID,
        "1200sqft": INVALID,
        "6, 500 sqft": INVALID,
        "1. sqft": INVALID,
        "980\xa0sqft": INVALID,
        "1e308 Acres": INVALID,
    },
    "date": {
        "02/15/21": date(2021, 2, 15),
        "2/5/98": date(1998, 2, 5),
        "1/1/69": date(1969, 1, 1),
        "12/31/68": date(2068, 12, 31),
        "\t2/29/2020 ": date(2020, 2, 29),
        "2021-02-03\n": date(2021, 2, 3),
        "10/10/1582": date(1582, 10, 10),
        " ": None,
        "2/29/1900": INVALID,
        "02/30/21": INVALID,
        "13/1/21": INVALID,
        "1/1/021": INVALID,
        "2021-2-3": INVALID,
        "0000-01-01": INVALID,
        "2021-02-03 10:00": INVALID,
        "nan": INVALID,
    },
}


def evaluate(spark, values, column_fn):
    df = spark.createDataFrame(list(enumerate(values)), "place int, v string")
    return [row[1] for row in sorted(df.select("place", column_fn(col("v"))).collect())]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("form", PARSE_CASES)
def test_parse_distinguishes_valid_blank_and_malformed_values(spark, form, ansi):
    def parse_and_flag(v):
        return struct(parsing.parse(v, form), parsing.is_malformed(v, form))

    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = dict(
            zip(
                PARSE_CASES[form],
                map(tuple, evaluate(spark, PARSE_CASES[form], parse_and_flag)),
            )
        )
    assert actual == {
        raw: (None, True) if value is INVALID else (value, False)
        for raw, value in PARSE_CASES[form].items()
    }


@pytest.mark.parametrize(
    ("form", "marks"),
    [("number", "$^"), ("money", "[$,-]"), ("area", parsing.AREA_STRIP_PATTERN)],
)
def test_parse_matches_python_reference_on_random_input(spark, form, marks):
    def reference_parse(raw):
        stripped = re.sub(marks, "", raw).strip(" \t\r\n")
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped):
            value = float(stripped) * (
                43560 if form == "area" and "Acres" in raw else 1
            )
            if math.isfinite(value):
                return value, False
        return None, stripped.lower() not in ("", "nan")

    rng = random.Random(1)
    tokens = [*"0179.,$-+e \n", "250", " sqft", " Acres", "nan"]
    inputs = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(5000)]
    actual = evaluate(
        spark,
        inputs,
        lambda v: struct(parsing.parse(v, form), parsing.is_malformed(v, form)),
    )
    assert list(map(tuple, actual)) == list(map(reference_parse, inputs))


@pytest.mark.parametrize(
    "read", [parsing.to_number, parsing.parse_currency, parsing.parse_area]
)
def test_strict_parsing_raises_only_on_malformed_values(spark, read):
    assert evaluate(spark, ["7", " ", None], lambda v: read(v, "raise")) == [
        7.0,
        None,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="'1.2M'"):
        evaluate(spark, ["7", "1.2M"], lambda v: read(v, "raise"))


def test_long_malformed_number_is_rejected_in_linear_time(spark):
    assert evaluate(spark, ["1" * 500_000 + "x"], parsing.to_number) == [None]


def test_parse_date_falls_back_to_extra_formats(spark):
    actual = evaluate(
        spark,
        ["2/5/98", " 05.02.1998", "soon"],
        lambda v: parsing.parse_date(v, ["dd.MM.yyyy"]),
    )
    assert actual == [date(1998, 2, 5), date(1998, 2, 5), None]


def test_log_label_round_trip(spark):
    def round_trip(v):
        label = parsing.log_label(v.cast("double"), 1)
        return array(label, parsing.invert_log_label(label, 1))

    assert evaluate(spark, ["9999", "-1"], round_trip) == [[4.0, 9999.0], [None, None]]


def test_text_helpers(spark):
    inputs = ["1 Acres", " \t", "\xa0", None]
    assert evaluate(spark, inputs, text.blank_to_null) == [
        "1 Acres",
        None,
        "\xa0",
        None,
    ]
    assert (
        evaluate(spark, inputs, lambda v: text.contains_token(v, "Acres"))
        == [True] + [False] * 3
    )
    assert evaluate(spark, [" Gas,gas , ,Forced  air"], text.list_terms) == [
        ["gas", "forced  air"]
    ]
    assert evaluate(spark, ["CAFÉ_2½ 南向き!"], text.words) == [["café", "2", "南向き"]]


def test_calendar_parts(spark):
    def extract_parts(v):
        day = v.cast("date")
        return struct(*date_parts(day).values(), year_month(day), week_start(day))

    (actual,) = evaluate(spark, ["1969-12-28"], extract_parts)
    assert tuple(actual) == (1969, 12, 28, 6, -4, "1969-12", date(1969, 12, 22))


def test_uniform_and_poisson_samples_have_expected_statistics(spark):
    samples = spark.range(200_000).select(
        uniform_draw(1, "id").alias("u"), uniform_draw(2, "id").alias("v")
    )
    count = poisson_count(col("u"))
    actual = samples.agg(avg("u"), corr("u", "v"), avg(count), variance(count)).first()
    assert list(actual) == pytest.approx([0.5, 0.0, 1.0, 1.0], abs=0.015)
