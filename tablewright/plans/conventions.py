"""Infer date formats and normalize category spellings in the scraped sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, regexp_replace

from tablewright.functions.parsing import DATE_FORMATS
from tablewright.operators.columns import text_columns
from tablewright.operators.date_formats import DateVotes, date_column_report
from tablewright.operators.spellings import apply_corrections, learn_corrections
from tablewright.plans.houses import DATE_COLUMN_NAMES, load_sales
from tablewright.runtime import new_work_dir, spread
from tablewright.sources.stored import StoredTable

CATEGORICAL_COLUMNS = ("home_type", "city", "zip_code")


def write_date_formats(
    sales: DataFrame,
    out_dir: str,
    col_names: Sequence[str] = DATE_COLUMN_NAMES,
    candidate_formats: Sequence[str] = tuple(DATE_FORMATS),
) -> DateVotes:
    """Overwrite ``date_formats`` with each column's ranked formats and their parsed row counts.

    Pass the result's ``formats`` as the date formats of the cleaning, split and training jobs.
    """
    spark = sales.sparkSession
    votes = DateVotes.count(sales, col_names, candidate_formats)
    StoredTable(spark, f"{out_dir}/date_formats").replace(
        votes.report(spark).coalesce(1)
    )
    return votes


def infer_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates using each column's most frequent formats, and flag ambiguous values."""
    dates = spread(
        load_sales(spark, data_dir).select("row_id", *DATE_COLUMN_NAMES), "row_id"
    )
    return write_date_formats(dates, new_work_dir(spark, "dates")).explain(
        dates, ["row_id"]
    )


def find_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which text columns contain dates, and infer each one's day/month/year order."""
    sales = spread(load_sales(spark, data_dir), "row_id")
    report = date_column_report(sales, text_columns(sales))
    return report.withColumn("formats", array_join("formats", ","))


def write_normalized_sales(
    sales: DataFrame, out_dir: str, col_names: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Overwrite ``corrections`` and the corrected ``sales`` table, and read back the latter.

    Also strips ZIP+4 suffixes and adds ``n_changed`` to each row. Other columns are unchanged.
    Normalization is idempotent: a second pass over the output finds nothing to correct.
    """
    spark = sales.sparkSession
    learned = learn_corrections(sales, col_names, {"zip_code": _strip_zip_suffix})
    corrections = StoredTable(spark, f"{out_dir}/corrections").replace(learned)
    corrected = apply_corrections(sales, corrections, col_names)
    return StoredTable(spark, f"{out_dir}/sales").replace(corrected)


def unify_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize home type, city and ZIP code, so variants are not rare categories in training."""
    normalized = write_normalized_sales(
        load_sales(spark, data_dir), new_work_dir(spark, "unified")
    )
    return normalized.select("row_id", *CATEGORICAL_COLUMNS, "n_changed")


def _strip_zip_suffix(zip_code: Column) -> Column:
    return regexp_replace(zip_code, r"^(\d{5})-\d{4}\z", "$1")
