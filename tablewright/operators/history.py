"""Trailing-window and lag features.

Rows are first aggregated by key and day, so a key's window holds at most one row per calendar
day, regardless of how many input rows the key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    grouping,
    lag,
    max_by,
    row_number,
    try_divide,
    unix_date,
)

from tablewright.operators.joins import lookup_join
from tablewright.runtime import materialize


def add_trailing_means(
    df: DataFrame, key: str, date_col: str, value_col: str, days: int
) -> DataFrame:
    """Add the count and mean of ``value_col`` over the ``days`` days before each row's date.

    ``n_key`` and ``key_mean`` cover rows with the same non-null key; ``n_all`` and ``all_mean``
    cover all rows. The row's own date is always excluded.
    """
    daily_df = (
        df.groupingSets([[key, date_col], [date_col]], key, date_col)
        .agg(
            grouping(key).cast("boolean").alias("_all"),
            count(value_col).alias("n"),
            F.sum(value_col).alias("total"),
        )
        .filter(col("_all") | col(key).isNotNull())
    )
    window = (
        Window.partitionBy("_all", key)
        .orderBy(unix_date(date_col))
        .rangeBetween(-days, -1)
    )
    n = F.sum("n").over(window)
    mean = try_divide(F.sum("total").over(window), n)
    stats_df = materialize(
        daily_df.select("_all", key, date_col, n.alias("n"), mean.alias("mean"))
    )

    per_key_df = (
        stats_df.filter(~col("_all"))
        .drop("_all")
        .toDF(key, date_col, "n_key", "key_mean")
    )
    overall_df = (
        stats_df.filter("_all").drop("_all", key).toDF(date_col, "n_all", "all_mean")
    )
    joined_df = lookup_join(
        lookup_join(df, per_key_df, [key, date_col]), overall_df, [date_col], base=df
    )
    return joined_df.fillna(0, ["n_key", "n_all"])


def add_previous_event(
    df: DataFrame, key: str, date_col: str, id_col: str, value_col: str
) -> DataFrame:
    """Join each row to the latest event with the same key on a strictly earlier date.

    Adds ``previous_<id_col>``, ``previous_<value_col>``, ``days_since`` and ``n_earlier`` (the
    number of distinct earlier dates for the key). Ties are broken by highest id. Rows with a null
    key have no previous event.
    """
    daily_df = (
        df.dropna(subset=[key, date_col])
        .groupBy(key, date_col)
        .agg(F.max(id_col).alias(id_col), max_by(value_col, id_col).alias(value_col))
    )
    window = Window.partitionBy(key).orderBy(date_col)
    previous_df = daily_df.select(
        key,
        date_col,
        lag(id_col).over(window).alias(f"previous_{id_col}"),
        lag(value_col).over(window).alias(f"previous_{value_col}"),
        datediff(date_col, lag(date_col).over(window)).alias("days_since"),
        (row_number().over(window) - 1).cast("long").alias("n_earlier"),
    )
    return lookup_join(
        df, previous_df.filter(col("n_earlier") > 0), [key, date_col]
    ).fillna(0, ["n_earlier"])
