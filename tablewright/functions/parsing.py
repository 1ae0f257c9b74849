"""Parse numbers, currency amounts, areas and dates from scraped text.

Input is valid, blank or malformed. Blank input always returns null. Malformed input returns null
with ``errors="coerce"`` and fails the job with ``errors="raise"``. Results are independent of the
session's ANSI mode, locale and time zone, and of other rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    log10,
    lower,
    nanvl,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    split_part,
    substring,
    substring_index,
    try_to_date,
    when,
)

from tablewright.functions.text import is_blank, strip_pattern, trim_space

# Formatting used by listing sites (currency characters, area units and thousands separators),
# and the conversion factor from acres to square feet.
CURRENCY_CHARS = "$,-"
AREA_STRIP_PATTERN = r"\b sqft\b|\b Acres\b|\b,\b"
ACRE_TOKEN = "Acres"
SQFT_PER_ACRE = 43560

# Two-digit years at or above this value map to the 1900s.
CENTURY_PIVOT = "69"

# Possessive quantifiers keep matching linear in the length of the text.
_PAD = r"[ \t\r\n]*+"
_DECIMAL = rf"^{_PAD}[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?{_PAD}\z"
_BLANK_NUMBER = rf"^{_PAD}(?i:nan)?{_PAD}\z"
_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_SLASH_DATE = r"^\d\d?/\d\d?/(?!0000)(?:\d\d){1,2}\z"

_FULL_MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
_MONTH_NAMES = [name[:3] for name in _FULL_MONTH_NAMES]
_DATE_FIELDS = {
    "day": r"0?[1-9]|[12]\d|3[01]",
    "month": r"0?[1-9]|1[0-2]",
    "month_name": f"(?i:{'|'.join(_MONTH_NAMES)})",
    "year": r"(?!0000)\d{4}",
    "short_or_long_year": r"(?!0000)(?:\d\d){1,2}",
}
# Named date formats, each defined as a separator followed by its fields in order.
DATE_FORMATS = {
    "mdy": ("/", "month", "day", "short_or_long_year"),
    "dmy": ("/", "day", "month", "short_or_long_year"),
    "ymd": ("-", "year", "month", "day"),
    "month_year": (" ", "month_name", "year"),
}
# Lenient formats that specify only the field order. They accept common separators, English month
# names, a leading weekday and a trailing time of day.
FIELD_ORDERS = {
    "month_first": ("month", "day", "short_or_long_year"),
    "day_first": ("day", "month", "short_or_long_year"),
    "year_first": ("year", "month", "day"),
}
_WEEKDAY = r"(?:mon|tues?|wed(?:nes)?|thu(?:rs)?|fri|sat(?:ur)?|sun)(?:day)?,? "
_FIELD_SEPARATOR = r"(?:[./-]|\.?,? )"
_TIME_ZONE = r"z|utc|gmt|[+-]\d\d(?::?\d\d)?"
_TIME_OF_DAY = (
    rf"(?:t|,? )\d\d?:\d\d(?::\d\d(?:\.\d++)?)?(?: ?[ap]m)?(?: ?(?:{_TIME_ZONE}))?"
)
_LIST_OF_NUMBERS = r"\d++,? \d++,? "

# Fast path: the most common pattern per value type. Matches are never malformed, so most values
# skip the full parse during validation.
_COMMON_PATTERNS = {
    "number": r"^\d{1,9}+(?:\.\d)?\z",
    "date": r"^(?:0?[1-9]|1[0-2])/(?:0?[1-9]|1\d|2[0-8])/\d\d\z",
    "money": r"^\$[\d,]{1,20}+\z",
    "area": r"^\d{1,3}+(?:,\d{3})? sqft\z",
}


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null.

    Modulo infinity preserves finite numbers and turns the rest into NaN. Unlike ``when``, it
    references ``number`` only once, so an expensive expression is not evaluated again.
    """
    return nanvl(number % math.inf, lit(None))


def to_number(text: Column, errors: str = "coerce") -> Column:
    """Parse a finite decimal in ASCII digits; ``1d``, ``1_000`` and ``Infinity`` are malformed."""
    return parse(text, "number", errors)


def parse_currency(text: Column, errors: str = "coerce") -> Column:
    """Parse a dollar amount. Hyphens are also stripped, so ``-$500`` is 500 and ``--`` is blank."""
    return parse(text, "money", errors)


def parse_area(text: Column, errors: str = "coerce") -> Column:
    """Parse an area such as ``1,200 sqft``, ``0.25 Acres`` or a plain number into square feet."""
    return parse(text, "area", errors)


def parse_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a date, trying ``formats`` in order and then ``yyyy-MM-dd`` or month/day/year."""
    return coalesce(
        *(parse_date_with_format(text, fmt) for fmt in formats),
        _parse_default_date(text),
    )


def parse_date_with_format(text: Column, date_format: str) -> Column:
    """Parse a date using a named format or a Spark pattern such as ``dd.MM.yy``.

    Named formats are the keys of ``DATE_FORMATS`` and ``FIELD_ORDERS``. Formats without a day
    default to the first of the month. ``FIELD_ORDERS`` formats return the date as written,
    ignoring any trailing time and time zone.
    """
    text = trim_space(text)
    if date_format in FIELD_ORDERS:
        return _parse_date_by_field_order(text, FIELD_ORDERS[date_format])
    if date_format not in DATE_FORMATS:
        parsed_date = try_to_date(text, date_format)
        if re.search("(?<!y)yy(?!y)", date_format):
            is_1900s = F.year(parsed_date) >= int(f"20{CENTURY_PIVOT}")
            return when(is_1900s, add_months(parsed_date, -1200)).otherwise(parsed_date)
        return parsed_date

    separator, *field_order = DATE_FORMATS[date_format]
    fields = {
        name: split_part(text, lit(separator), lit(i))
        for i, name in enumerate(field_order, 1)
    }
    if "month_name" in fields:
        fields["month"] = array_position(lit(_MONTH_NAMES), lower(fields["month_name"]))
    if "short_or_long_year" in fields:
        fields["year"] = _expand_year(fields["short_or_long_year"])
    ymd_text = concat_ws(
        "-", fields["year"], fields["month"], fields.get("day", lit("1"))
    )
    # Check day and month ranges in the regex first, because failed casts are slow.
    pattern = separator.join(f"(?:{_DATE_FIELDS[name]})" for name in field_order)
    return when(text.rlike(rf"^{pattern}\z"), ymd_text).try_cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date with no surrounding whitespace."""
    return when(text.rlike(_ISO_DATE), text).try_cast("date")


def parse_integer(text: Column) -> Column:
    """Parse an optional minus sign and up to 18 ASCII digits, with no surrounding whitespace."""
    return when(text.rlike(r"^-?\d{1,18}\z"), text).try_cast("long")


def parse(
    text: Column, value_type: str, errors: str = "coerce", col_name: str = "the input"
) -> Column:
    """Parse text as a value type in ``PARSERS``; ``col_name`` is used in error messages."""
    if errors not in ("coerce", "raise"):
        raise ValueError(f"errors must be 'coerce' or 'raise', not {errors!r}")
    value = PARSERS[value_type](text)
    if errors == "coerce":
        return value
    message = concat(lit(f"Cannot read {col_name} as {value_type}: '"), text, lit("'"))
    return coalesce(value, when(~_is_blank(text, value_type), raise_error(message)))


def is_malformed(text: Column, value_type: str) -> Column:
    """Check whether text is non-blank but cannot be parsed as ``value_type``; never null."""
    parse_failed = parse(text, value_type).isNull() & ~_is_blank(text, value_type)
    return when(~text.rlike(_COMMON_PATTERNS[value_type]), parse_failed).otherwise(
        False
    )


def log_label(amount: Column, offset: float) -> Column:
    """Return ``log10(amount + offset)``, or null if the sum is not positive."""
    return log10(amount + offset)


def invert_log_label(label: Column, offset: float) -> Column:
    return F.pow(10.0, label) - offset


def _strip_formatting(text: Column, value_type: str) -> Column:
    """Remove the currency characters, units or separators that apply to ``value_type``."""
    if value_type == "area":
        return strip_pattern(text, AREA_STRIP_PATTERN)
    for char in CURRENCY_CHARS if value_type == "money" else ():
        text = replace(text, lit(char))
    return text


def _is_blank(text: Column, value_type: str) -> Column:
    return (
        is_blank(text)
        if value_type == "date"
        else _strip_formatting(text, value_type).rlike(_BLANK_NUMBER)
    )


def _parse_number(text: Column) -> Column:
    # Null out malformed values before casting: a failed cast throws internally, which is slow.
    return finite_or_null(when(text.rlike(_DECIMAL), text).try_cast("double"))


def _parse_money(text: Column) -> Column:
    return _parse_number(_strip_formatting(text, "money"))


def _parse_area(text: Column) -> Column:
    numeric_text = get(
        regexp_extract_all(_strip_formatting(text, "area"), lit(_DECIMAL), 0), 0
    )
    sqft_per_unit = when(text.contains(ACRE_TOKEN), SQFT_PER_ACRE).otherwise(1)
    return finite_or_null(numeric_text.try_cast("double") * sqft_per_unit)


def _expand_year(year: Column) -> Column:
    century = (
        when(length(year) == 4, "").when(year >= CENTURY_PIVOT, "19").otherwise("20")
    )
    return concat(century, year)


def _parse_date_by_field_order(text: Column, field_order: Sequence[str]) -> Column:
    month_pattern = "|".join(
        [_DATE_FIELDS["month"], *_FULL_MONTH_NAMES, "sept", *_MONTH_NAMES]
    )
    groups = {name: f"({_DATE_FIELDS[name]})" for name in field_order} | {
        "month": f"({month_pattern})"
    }
    groups["day"] += "(?:st|nd|rd|th)?"
    date_pattern = _FIELD_SEPARATOR.join(groups.values())
    pattern = rf"(?i)^(?!{_LIST_OF_NUMBERS})(?:{_WEEKDAY})?{date_pattern}(?:{_TIME_OF_DAY})?\z"

    fields = {
        name: regexp_extract(text, pattern, i) for i, name in enumerate(field_order, 1)
    }
    year = (
        fields["year"]
        if "year" in fields
        else _expand_year(fields["short_or_long_year"])
    )
    month_tokens = [
        *_MONTH_NAMES,
        *(f"{n:0{width}}" for width in (1, 2) for n in range(1, 13)),
    ]
    month_pos = array_position(
        lit(month_tokens), lower(substring(fields["month"], 1, 3))
    )
    ymd_text = concat_ws("-", year, (month_pos - 1) % 12 + 1, fields["day"])
    return when(text.rlike(pattern), ymd_text).try_cast("date")


def _parse_default_date(text: Column) -> Column:
    text = trim_space(text)
    year = _expand_year(substring_index(text, "/", -1))
    month_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    ymd_text = when(text.rlike(_SLASH_DATE), concat(year, lit("-"), month_day))
    return ymd_text.when(text.rlike(_ISO_DATE), text).try_cast("date")


PARSERS: dict[str, Callable[[Column], Column]] = {
    "number": _parse_number,
    "date": _parse_default_date,
    "money": _parse_money,
    "area": _parse_area,
}
