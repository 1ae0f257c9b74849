"""Select, convert and reshape columns. Names are treated literally, including dots and spaces."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, nanvl, struct, when
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from tablewright.functions.dates import date_parts
from tablewright.functions.parsing import parse


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    available = df.columns
    missing = [name for name in dict.fromkeys(names) if name not in available]
    if missing:
        raise MissingColumnsError(
            f"The table lacks the columns {missing}; it has {available}"
        )


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    require_columns(df, names)
    return df.select(*map(column, names))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise if a column does not exist."""
    require_columns(df, names)
    return df.drop(*names)


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def text_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, StringType)


def select_by_type(df: DataFrame, *types: type[DataType]) -> DataFrame:
    return select_columns(df, columns_of_type(df, *types))


def nan_as_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null, as Spark sorts NaN above every number."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return nanvl(column(name), lit(None))
    return column(name)


def convert_columns(
    df: DataFrame, names: Sequence[str], convert: Callable[[Column], Column]
) -> DataFrame:
    """Replace each named column with the result of applying ``convert`` to it."""
    require_columns(df, names)
    return df.withColumns({name: convert(column(name)) for name in names})


def parse_columns(
    df: DataFrame, formats: Mapping[str, str], errors: str = "coerce"
) -> DataFrame:
    """Parse columns using the given formats. Idempotent, since only string columns are parsed."""
    require_columns(df, formats)
    unparsed_cols = [name for name in text_columns(df) if name in formats]
    return df.withColumns(
        {n: parse(column(n), formats[n], errors, n) for n in unparsed_cols}
    )


def update_where(
    df: DataFrame, name: str, condition: Column, value: Column
) -> DataFrame:
    """Set a column to ``value`` in the rows where ``condition`` is true."""
    return convert_columns(
        df, [name], lambda original: when(condition, value).otherwise(original)
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column while blocking predicate pushdown, for an expensive expression filtered on later.

    Catalyst pushes a filter below a projection by inlining the expression into every comparison.
    It does not do this through a generator, and a one-element ``explode`` has negligible overhead.
    A generator also starts a new method in the generated code.
    """
    return df.withColumn(name, explode(array(value)))


def add_date_parts(df: DataFrame, name: str, prefix: str | None = None) -> DataFrame:
    """Add a date's calendar parts as ``<prefix>_year``, ``<prefix>_month`` and so on."""
    parts = date_parts(column(name))
    return df.withColumns(
        {f"{prefix or name}_{part}": value for part, value in parts.items()}
    )


def unpivot_columns(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named columns to long format: ``keep``, ``column_name`` and ``value``."""
    require_columns(df, [*keep, *names])
    return df.unpivot(
        [*map(column, keep)], [*map(column, names)], "column_name", "value"
    )


def explode_variants(
    df: DataFrame, name: str, **variants: Mapping[str, Column]
) -> DataFrame:
    """Explode each row into one row per variant, adding the variant's name and column values.

    This lets several groupings of the same table share one scan and one shuffle.
    """
    structs = [
        struct(
            lit(variant).alias(name),
            *(value.alias(key) for key, value in values.items()),
        )
        for variant, values in variants.items()
    ]
    return df.select("*", inline(array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
