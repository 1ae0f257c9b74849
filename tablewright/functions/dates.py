"""Extract calendar features from date columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    dayofmonth,
    lit,
    month,
    substring,
    unix_date,
    weekday,
    year,
)

DATE_PARTS = {
    "year": year,
    "month": month,
    "day": dayofmonth,
    "weekday": weekday,
    "epoch_day": unix_date,
}


def day_literal(value: date) -> Column:
    """Build a date literal from a string to avoid time zone and legacy calendar shifts."""
    return lit(value.isoformat()).cast("date")


def date_parts(date_col: Column) -> dict[str, Column]:
    """Extract the year, month, day of month, weekday (Monday is 0) and days since 1970-01-01."""
    return {part: extract(date_col) for part, extract in DATE_PARTS.items()}


def year_month(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``, avoiding ``date_format``'s cast to a zoned timestamp."""
    return substring(date_col.cast("string"), 1, 7)


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date_col, weekday(date_col))
