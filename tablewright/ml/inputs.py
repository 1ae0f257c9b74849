"""Per-column feature extraction and statistics, by column kind.

Number, money, area and date columns produce *numeric features* with outlier bounds. Category,
term list and text columns produce *tokens*, all of which are hashed into indicator features.
Categories are also target encoded in ``ml.levels``. A code stays a string for target encoding, so
distinct values cannot collide, and a parsed copy serves as its numeric feature.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    isnan,
    lit,
    log10,
    percentile_approx,
    posexplode,
    regexp_replace,
    split,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from tablewright.functions.dates import DATE_PARTS
from tablewright.functions.parsing import PARSERS, finite_or_null, to_number
from tablewright.functions.text import list_terms, trim_space, words
from tablewright.operators.columns import (
    column,
    columns_of_type,
    parse_columns,
    require_columns,
    with_column_no_pushdown,
)
from tablewright.operators.imputation import clip

LEVEL_KINDS = ("category", "code")
# Number of hash buckets per kind, shared by the tokens of all columns of that kind.
TOKEN_BUCKETS = {"category": 256, "terms": 256, "text": 512}

_FENCE_MULTIPLIER = 0.75
_MIN_LOG_DECADES = 4.0
_TAIL_MARGIN = 0.1
_MAX_ABS_VALUE = 1e100
_MIN_LOG_INPUT = 1e-100


@dataclass(frozen=True)
class NumericFeature:
    """A numeric feature: a column's ``value``, its target encoding (``level``) or a date part.

    ``low`` and ``high`` are the outlier bounds, on the scale returned by ``scaled``.
    """

    source: str
    part: str
    log: bool = False
    low: float = -math.inf
    high: float = math.inf
    median: float = 0.0
    is_code: bool = False

    def raw(self) -> Column:
        """Return the unscaled value or date part from the output of ``with_numeric_codes``."""
        source = column(
            _numeric_code_name(self.source) if self.is_code else self.source
        )
        if self.part == "value":
            return clip(finite_or_null(source), -_MAX_ABS_VALUE, _MAX_ABS_VALUE)
        return DATE_PARTS[self.part](source).cast("double")

    def scaled(self, raw: Column) -> Column:
        """Apply the log transform if enabled, which maps non-positive values far below ``low``."""
        return log10(clip(raw, _MIN_LOG_INPUT, _MAX_ABS_VALUE)) if self.log else raw

    @property
    def unit(self) -> float:
        """The distance between the bounds, with a minimum on a log scale.

        Log-scaled amounts can plausibly span several orders of magnitude.
        """
        return max(self.high - self.low, _MIN_LOG_DECADES if self.log else 0.0)

    def excess(self, value: Column) -> Column:
        """Return how far a scaled value lies below (< 0) or above the bounds, in ``unit``s."""
        return (value - clip(value, self.low, self.high)) / self.unit

    def softened(self, value: Column, excess: Column) -> Column:
        """Soft-clip both tails, preserving order while keeping outliers from dominating a fit."""
        margin = _TAIL_MARGIN * self.unit
        return clip(value, self.low, self.high) + margin * excess / (
            _TAIL_MARGIN + F.abs(excess)
        )


def cast_by_kind(df: DataFrame, kinds: Mapping[str, str]) -> DataFrame:
    """Cast each column to double, date or string according to its kind. Idempotent."""
    require_columns(df, kinds)
    formats = {name: kind for name, kind in kinds.items() if kind in PARSERS}
    target_types = dict.fromkeys(kinds, "string")
    target_types |= {
        name: "date" if fmt == "date" else "double" for name, fmt in formats.items()
    }
    parsed_df = parse_columns(df, formats)
    current_types = dict(parsed_df.dtypes)
    casts = {
        name: column(name).cast(dtype)
        for name, dtype in target_types.items()
        if current_types[name] != dtype
    }
    codes = {
        name: _normalize_code(df, name)
        for name, kind in kinds.items()
        if kind == "code"
    }
    return parsed_df.withColumns(casts | codes)


def with_numeric_codes(
    typed_df: DataFrame, features: Sequence[NumericFeature]
) -> DataFrame:
    """Add a numeric copy of each code feature, parsed once per row. Call after ``cast_by_kind``."""
    for name in (feature.source for feature in features if feature.is_code):
        typed_df = with_column_no_pushdown(
            typed_df, _numeric_code_name(name), to_number(column(name))
        )
    return typed_df


def _numeric_code_name(name: str) -> str:
    return f"_magnitude_{name}"


def _normalize_code(df: DataFrame, name: str) -> Column:
    """Normalize a code so that 7, 7.0 and " 7 " give the same string. Leading zeros are kept."""
    text = column(name).cast("string")
    if name in columns_of_type(df, FloatType, DoubleType):
        integer_value = when(column(name) % 1 == 0, column(name)).try_cast("long")
        text = coalesce(integer_value.cast("string"), when(~isnan(column(name)), text))
    return regexp_replace(trim_space(text), r"^([+-]?\d++)\.0*+\z", "$1")


def steady(value: float, digits: int = 11) -> float:
    """Round to significant digits, as an aggregate's last digits vary with task completion order."""
    return float(f"{value:.{digits}g}")


def _column_tokens(column_index: int, name: str, kind: str) -> Column:
    """Tokenize a column, prefixing each token with the column index to keep columns distinct."""
    prefix = lit(f"{column_index}:")
    if kind == "category":
        return array(concat_ws("=", prefix, column(name)))
    text = coalesce(column(name), lit(""))
    terms = list_terms(text) if kind == "terms" else array_distinct(words(text))
    # Terms never contain commas. Joining and splitting supports codegen, unlike ``transform``.
    joined_tokens = concat(prefix, array_join(terms, f",{column_index}:"))
    return split(joined_tokens, ",")


def tokenize_columns(kinds: Mapping[str, str], kind: str) -> Column:
    """Return one array of the categories, terms or words from all columns of the given kind."""
    columns = enumerate(kinds.items())
    return concat(
        *(_column_tokens(i, name, kind) for i, (name, k) in columns if k == kind)
    )


def fit_numeric_features(
    typed_df: DataFrame, kinds: Mapping[str, str]
) -> list[NumericFeature]:
    """Return the non-constant numeric and date part features, each with a fitted scale."""
    candidates = [
        NumericFeature(name, part, is_code=kind == "code")
        for name, kind in kinds.items()
        if kind in (*PARSERS, "code")
        for part in (DATE_PARTS if kind == "date" else ["value"])
    ]
    if not candidates:
        return []
    quantiles_df = (
        with_numeric_codes(typed_df, candidates)
        .select(
            posexplode(array(*map(NumericFeature.raw, candidates))).alias("place", "x")
        )
        .groupBy("place")
        .agg(
            percentile_approx("x", [0.0, 0.01, 0.5, 0.99, 1.0], 2000).alias("quantiles")
        )
        .filter(get("quantiles", 0) < get("quantiles", 4))
    )
    return [
        _fit_scale(candidates[row.place], *row.quantiles)
        for row in sorted(quantiles_df.collect())
    ]


def _fit_scale(
    feature: NumericFeature,
    minimum: float,
    low: float,
    median: float,
    high: float,
    maximum: float,
) -> NumericFeature:
    """Set bounds well outside the 1st and 99th percentiles, on a log scale if right-skewed."""
    if low == high:
        low, high = minimum, maximum
    use_log = (
        feature.part == "value" and low > 0 and high - median > 1.5 * (median - low)
    )
    if use_log:
        low, median, high = map(math.log10, (low, median, high))
    margin = (high - low) * _FENCE_MULTIPLIER
    return replace(
        feature, log=use_log, low=low - margin, high=high + margin, median=median
    )
