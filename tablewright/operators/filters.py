"""Range filters and time-based train/test splits."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tablewright.functions.dates import day_literal
from tablewright.operators.columns import column, nan_as_null


def filter_between(df: DataFrame, col_name: str, low: float, high: float) -> DataFrame:
    """Keep rows with a value in ``[low, high]``. Rows with a null or NaN value are dropped."""
    return df.filter(nan_as_null(df, col_name).between(low, high))


def is_outlier(df: DataFrame, col_name: str, low: float, high: float) -> Column:
    """Return whether a value is outside ``[low, high]``. Nulls and NaNs are not outliers."""
    return coalesce(~nan_as_null(df, col_name).between(low, high), lit(False))


def flag_outliers(
    df: DataFrame, col_name: str, low: float, high: float, flag: str = "is_outlier"
) -> DataFrame:
    return df.withColumn(flag, is_outlier(df, col_name, low, high))


def drop_outliers(df: DataFrame, col_name: str, low: float, high: float) -> DataFrame:
    """Drop rows outside the range. Unlike ``filter_between``, nulls and NaNs are kept."""
    return df.filter(~is_outlier(df, col_name, low, high))


def count_outliers(df: DataFrame, col_name: str, low: float, high: float) -> DataFrame:
    n_outliers = count_if(is_outlier(df, col_name, low, high))
    return df.agg(count("*").alias("n_rows"), n_outliers.alias("n_outliers"))


@dataclass(frozen=True)
class SplitDates:
    """Train on ``[train_start, test_start)`` and test on ``[test_start, test_end)``."""

    train_start: date
    test_start: date
    test_end: date

    def __post_init__(self) -> None:
        if not self.train_start < self.test_start < self.test_end:
            raise ValueError(
                "Split dates must rise from train start to test start to test end, not "
                f"{self.train_start}, {self.test_start}, {self.test_end}"
            )

    def split_name(self, date_col: Column) -> Column:
        """Label a date as ``train`` or ``test``; null and out-of-range dates return null."""
        train_label = when(
            in_period(date_col, self.train_start, self.test_start), "train"
        )
        return train_label.when(
            in_period(date_col, self.test_start, self.test_end), "test"
        )


def in_period(date_col: Column, start: date, end: date) -> Column:
    return (date_col >= day_literal(start)) & (date_col < day_literal(end))


def time_split(df: DataFrame, col_name: str, dates: SplitDates) -> DataFrame:
    """Keep rows in the train and test periods and label them in a new ``split_name`` column."""
    date_col = column(col_name)
    in_range_df = df.filter(in_period(date_col, dates.train_start, dates.test_end))
    return in_range_df.withColumn("split_name", dates.split_name(date_col))


def is_train() -> Column:
    return col("split_name") == "train"


def train_and_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Separate the output of ``time_split`` into train and test DataFrames."""
    return split_df.filter(is_train()), split_df.filter(~is_train())
