"""Data profiling: missing values, frequent values, distributions and malformed text."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    md5,
    percentile_approx,
    posexplode,
    size,
    struct,
    substr,
    substring,
    translate,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tablewright.functions.parsing import is_malformed
from tablewright.functions.text import is_blank
from tablewright.operators.columns import (
    column,
    columns_of_type,
    convert_columns,
    drop_columns,
    nan_as_null,
    select_by_type,
    text_columns,
    unpivot_columns,
    with_column_no_pushdown,
)
from tablewright.operators.joins import lookup_join
from tablewright.operators.ranking import QUARTILES, summarize_values
from tablewright.runtime import (
    map_concurrently,
    materialize_with_metrics,
    create_local_df,
)

MAX_NULL_SHARE = 0.3

# Sketch sizes: 2**14 registers give distinct counts a standard error of 0.8%, and tracking 6,000
# values bounds the error of a frequency by 0.043% of the rows.
_DISTINCT_SKETCH_BITS = 14
_MAX_TRACKED_VALUES = 6000
_MAX_UNHASHED_LENGTH = 48
_HEX_DIGITS = "0123456789abcdef"


def is_sparse(n_null, n_rows, max_null_share: float = MAX_NULL_SHARE):
    """Return whether the null share exceeds the threshold. Accepts integers or integer columns.

    The comparison uses integer arithmetic, so a column exactly at the threshold is never sparse.
    """
    threshold = Fraction(max_null_share).limit_denominator(10_000)
    return n_null * threshold.denominator > n_rows * threshold.numerator


def count_where(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Count matching rows in a single scan, returning one row with ``n_rows`` per condition."""
    counts_df = df.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return counts_df.unpivot([], None, label_col, "n_rows")


@dataclass(frozen=True)
class NullCounts:
    """A table's row count and missing value count per column, in schema order."""

    n_rows: int
    n_null: dict[str, int]

    def sparse_columns(
        self, max_null_share: float = MAX_NULL_SHARE, keep: Collection[str] = ()
    ) -> list[str]:
        return [
            name
            for name, n_null in self.n_null.items()
            if name not in keep and is_sparse(n_null, self.n_rows, max_null_share)
        ]


def null_counts(df: DataFrame) -> NullCounts:
    """Count nulls and NaNs in every column in one scan. Blank strings do not count as missing."""
    n_rows, *non_null_counts = df.agg(
        count("*"), *(count(nan_as_null(df, name)) for name in df.columns)
    ).first()
    return NullCounts(
        n_rows, {name: n_rows - n for name, n in zip(df.columns, non_null_counts)}
    )


def drop_sparse_columns(
    df: DataFrame, max_null_share: float = MAX_NULL_SHARE, keep: Collection[str] = ()
) -> DataFrame:
    """Drop the columns with too many missing values, except those in ``keep``."""
    return drop_columns(df, null_counts(df).sparse_columns(max_null_share, keep))


def missing_text_report(df: DataFrame) -> DataFrame:
    """Report row, null and blank counts, null share and a sparsity flag for each text column."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count(column(name)).alias("n_present"),
            count_if(is_blank(column(name))).alias("n_blank"),
        )
        for name in text_columns(df)
    ]
    counts_df = df.agg(
        count("*").alias("n_rows"), array(*column_stats).alias("entries")
    )
    n_null = col("n_rows") - col("n_present")
    return counts_df.select("n_rows", inline("entries")).select(
        "column_name",
        "n_rows",
        n_null.alias("n_null"),
        "n_blank",
        try_divide(n_null, "n_rows").alias("null_share"),
        is_sparse(n_null, col("n_rows")).alias("is_sparse"),
    )


def schema_report(
    df: DataFrame, before: NullCounts, after: NullCounts | None = None
) -> DataFrame:
    """Report each column's position, type, and null count ``before`` and ``after`` a conversion."""
    after = after or null_counts(df)
    rows = [
        (name, position, data_type, before.n_null[name], after.n_null[name])
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    schema = "column_name string, column_no int, data_type string, n_null_raw long, n_null long"
    return create_local_df(df.sparkSession, rows, schema)


def describe(df: DataFrame) -> DataFrame:
    """Describe the numeric columns, falling back to the text columns if there are none."""
    return (
        describe_numeric(df) if columns_of_type(df, NumericType) else describe_text(df)
    )


def shorten_long_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace long strings with a prefix followed by a 128-bit hash of the full value.

    Values stay distinct, and keep their sort order unless they share the same prefix.
    """

    def shorten(text: Column) -> Column:
        shortened = concat(substring(text, 1, _MAX_UNHASHED_LENGTH), md5(text))
        return when(
            substring(text, _MAX_UNHASHED_LENGTH + 1, 1) != "", shortened
        ).otherwise(text)

    return convert_columns(df, columns, shorten)


def describe_text(df: DataFrame) -> DataFrame:
    """Report each text column's non-null count, distinct count and mode (smallest value on ties).

    Values are counted after ``shorten_long_text`` to avoid shuffling free text. If a column's mode
    was shortened, the column is rescanned for only the values tied at the top count.
    """
    columns = text_columns(df)
    value = col("value")
    neg_count = -col("count")
    prefix = substring(value, 1, _MAX_UNHASHED_LENGTH)
    digest = substr(value, lit(_MAX_UNHASHED_LENGTH + 1))
    inverted_digest = when(
        digest != "", translate(digest, _HEX_DIGITS, _HEX_DIGITS[::-1])
    )
    # Among the values tied at the top count, find the first and last with the smallest prefix.
    first_mode = F.min(struct(neg_count, value))
    last_mode = F.min(struct(neg_count, prefix, inverted_digest, value))
    counts_df = (
        unpivot_columns(shorten_long_text(df, columns), columns)
        .dropna()
        .groupBy("column_name", value)
        .count()
    )
    profile_df = counts_df.groupBy("column_name").agg(
        F.sum("count"),
        count("*"),
        first_mode["value"],
        last_mode["value"],
        F.max("count"),
    )

    def build_report_row(row: Row) -> tuple:
        name, n, n_unique, top_value, last_tied, top_count = row
        if len(top_value) > _MAX_UNHASHED_LENGTH:
            top_value = _resolve_full_top_value(
                df.select(column(name).alias("text")), top_value, last_tied, top_count
            )
        return name, n, n_unique, top_value, top_count

    rows_by_column = {
        row[0]: row
        for row in map_concurrently(
            df.sparkSession, build_report_row, profile_df.collect()
        )
    }
    schema = (
        "column_name string, n long, n_unique long, top_value string, top_count long"
    )
    report_rows = (
        rows_by_column.get(name, (name, 0, 0, None, None)) for name in columns
    )
    return create_local_df(df.sparkSession, report_rows, schema)


def _resolve_full_top_value(
    text_df: DataFrame, first_tied: str, last_tied: str, top_count: int
) -> str:
    """Return the smallest string with ``top_count`` rows whose short form is in the tied range."""
    same_prefix_df = text_df.filter(
        col("text").startswith(first_tied[:_MAX_UNHASHED_LENGTH])
    )
    candidates_df = same_prefix_df.withColumn("digest", md5("text"))
    if first_tied == last_tied:
        return (
            candidates_df.filter(col("digest") == first_tied[_MAX_UNHASHED_LENGTH:])
            .first()
            .text
        )
    if top_count > 1:
        top_digests_df = (
            candidates_df.groupBy("digest").count().filter(col("count") == top_count)
        )
        candidates_df = lookup_join(
            candidates_df, top_digests_df, ["digest"], "left_semi"
        )
    return candidates_df.agg(F.min("text")).first()[0]


def approx_describe_text(df: DataFrame) -> DataFrame:
    """Approximate ``describe_text`` by shuffling fixed-size sketches instead of values."""
    columns = text_columns(df)
    hll_sketch = hll_sketch_agg(xxhash64("value"), _DISTINCT_SKETCH_BITS)
    frequent_items = call_function(
        "approx_top_k", col("value"), lit(1), lit(_MAX_TRACKED_VALUES)
    )
    top_item = get(frequent_items, 0)
    # The sketch returns no item if all frequencies are below its error bound; any value then works.
    profile_df = (
        unpivot_columns(df, columns)
        .dropna()
        .groupBy("column_name")
        .agg(
            count("*").alias("n"),
            least(hll_sketch_estimate(hll_sketch), count("*")).alias("approx_unique"),
            coalesce(top_item["item"], F.min("value")).alias("top_value"),
            coalesce(top_item["count"], lit(1)).alias("approx_top_count"),
        )
    )
    return fill_missing_report_rows(profile_df, columns, zero=["n", "approx_unique"])


def describe_numeric(df: DataFrame) -> DataFrame:
    """Report counts, mean, sample stddev, min, max and exact quartiles for each numeric column."""
    numeric_df, metrics = materialize_with_metrics(_as_doubles(df), n_rows=count("*"))
    summary_df = summarize_values(
        unpivot_columns(numeric_df, numeric_df.columns), ["column_name"]
    )
    return fill_missing_report_rows(summary_df, numeric_df.columns, zero=["n"]).select(
        "column_name",
        "n",
        (metrics["n_rows"] - col("n")).alias("n_missing"),
        "mean_value",
        "stddev_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def approx_quantiles(
    df: DataFrame, percentiles: Sequence[int], accuracy: int = 2_000
) -> DataFrame:
    """Estimate each numeric column's percentiles with relative rank error ``1 / accuracy``."""
    numeric_df = _as_doubles(df)
    estimates = percentile_approx("value", [pct / 100 for pct in percentiles], accuracy)
    estimates_df = (
        unpivot_columns(numeric_df, numeric_df.columns)
        .groupBy("column_name")
        .agg(count("value").alias("n"), estimates.alias("estimates"))
    )
    return (
        fill_missing_report_rows(estimates_df, numeric_df.columns, zero=["n"])
        .select("*", posexplode(lit(list(percentiles))).alias("place", "pct"))
        .select(
            "column_name", "pct", "n", get("estimates", "place").alias("quantile_value")
        )
    )


def get_malformed_rows(df: DataFrame, formats: Mapping[str, str]) -> DataFrame:
    """Return rows with malformed values, listing the affected columns in ``junk_columns``."""
    return flag_malformed_columns(df, formats).filter(size("junk_columns") > 0)


def flag_malformed_columns(df: DataFrame, formats: Mapping[str, str]) -> DataFrame:
    """Add ``junk_columns``, the names of the columns that fail to parse in each row."""
    # One projection per format keeps each generated method small enough for the JVM to compile.
    flagged_df = df.withColumn("junk_columns", array().cast("array<string>"))
    for fmt in dict.fromkeys(formats.values()):
        columns = [name for name in formats if formats[name] == fmt]
        failures = array(
            *(when(is_malformed(column(c), fmt), c).otherwise("") for c in columns)
        )
        all_failures = concat("junk_columns", array_remove(failures, ""))
        flagged_df = with_column_no_pushdown(flagged_df, "junk_columns", all_failures)
    return flagged_df


def junk_values(
    malformed_df: DataFrame, formats: Mapping[str, str], id_col: str
) -> DataFrame:
    """Return one row per malformed value. The input must already have ``junk_columns``."""
    format_map = create_map(*(lit(part) for entry in formats.items() for part in entry))
    return (
        unpivot_columns(malformed_df, list(formats), keep=[id_col, "junk_columns"])
        .filter(array_contains("junk_columns", col("column_name")))
        .select(
            id_col,
            "column_name",
            col("value").alias("raw_value"),
            format_map[col("column_name")].alias("value_form"),
        )
    )


def fill_missing_report_rows(
    report_df: DataFrame, columns: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Add zero-count rows for columns missing from a report that has at most one row per column."""
    columns_df = create_local_df(
        report_df.sparkSession, zip(columns), "column_name string"
    )
    return columns_df.join(broadcast(report_df), "column_name", "left").fillna(
        0, list(zero)
    )


def _as_doubles(df: DataFrame) -> DataFrame:
    numeric_df = select_by_type(df, NumericType)
    return numeric_df.withColumns(
        {c: nan_as_null(df, c).cast("double") for c in numeric_df.columns}
    )
