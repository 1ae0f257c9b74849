"""Text cleaning and tokenization. Whitespace always means space, tab, CR and LF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

WHITE_SPACE = " \t\r\n"
MISSING_TEXT = "(missing)"


def trim_space(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether text is empty or only whitespace; return null for null input."""
    return trim_space(text) == ""


def blank_to_null(text: Column) -> Column:
    return when(~is_blank(text), text)


def strip_pattern(text: Column, pattern: str) -> Column:
    """Remove every match of a regular expression."""
    return regexp_replace(text, pattern, "")


def contains_token(text: Column, token: str) -> Column:
    """Check for a case-sensitive substring, returning false for null text."""
    return coalesce(text.contains(token), lit(False))


def fill_missing_text(text: Column | str) -> Column:
    """Replace nulls with ``MISSING_TEXT`` to label the null group in reports."""
    return coalesce(text, lit(MISSING_TEXT))


def list_terms(text: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, lowercase, non-empty terms."""
    term_pattern = f"[^,{WHITE_SPACE}](?:[^,]*[^,{WHITE_SPACE}])?"
    return array_distinct(regexp_extract_all(lower(text), lit(term_pattern), 0))


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and decimal digits, preserving order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)
