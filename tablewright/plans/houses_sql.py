"""DuckDB SQL fragments that parse scraped house data and apply the cleaned recipe."""

from __future__ import annotations

from collections.abc import Iterable

AMOUNT_FORMATS = {
    "sold_price": "money",
    "listed_price": "money",
    "tax_assessed_value": "money",
    "annual_tax_amount": "money",
    "livable_area": "area",
    "lot_size": "area",
}
NUMERIC_FORMATS = AMOUNT_FORMATS | {
    "last_sold_price": "money",
    "year_built": "number",
    "bedrooms": "number",
    "bathrooms": "number",
    "garage_spaces": "number",
    "school_score": "number",
}
ALL_FORMATS = NUMERIC_FORMATS | {
    "sold_on": "date",
    "listed_on": "date",
    "last_sold_on": "date",
}

FEATURES = [
    "listed_price",
    "annual_tax_amount",
    "livable_area",
    "lot_size",
    "year_built",
    "bedrooms",
    "bathrooms",
]


def render_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template with each name substituted for ``{0}``, and join the results."""
    return separator.join(template.format(name) for name in names)


def trim_sql(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(13))"


def _strip_symbols_sql(expr: str, fmt: str) -> str:
    patterns = {"money": "[$,-]", "area": r"\b sqft\b|\b Acres\b|\b,\b"}
    return trim_sql(
        f"regexp_replace({expr}, '{patterns[fmt]}', '', 'g')"
        if fmt in patterns
        else expr
    )


def _parse_date_sql(expr: str) -> str:
    month, day, year = (
        f"split_part({expr}, '/', {position})" for position in (1, 2, 3)
    )
    century = f"CASE WHEN length({year}) = 4 THEN '' WHEN {year} >= '69' THEN '19' ELSE '20' END"
    return f"""TRY_CAST(CASE
        WHEN regexp_matches({expr}, '^0000-|/0000$') THEN NULL
        WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN {expr}
        WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{2}}|[0-9]{{4}})')
        THEN {century} || {year} || '-' || {month} || '-' || {day} END AS DATE)"""


def parse_value_sql(expr: str, fmt: str) -> str:
    stripped = _strip_symbols_sql(expr, fmt)
    if fmt == "date":
        return _parse_date_sql(stripped)
    unit_conversion = (
        f" * if(contains({expr}, 'Acres'), 43560, 1)" if fmt == "area" else ""
    )
    value = f"TRY_CAST({stripped} AS DOUBLE){unit_conversion}"
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"if(regexp_full_match({stripped}, '{decimal_pattern}') AND isfinite({value}), {value}, NULL)"


def junk(column: str) -> str:
    """Build a predicate matching non-missing values in a column that failed to parse.

    The query must join the raw row, aliased ``raw``, to its typed row, aliased ``t``.
    """
    fmt = ALL_FORMATS[column]
    null_tokens = "('')" if fmt == "date" else "('', 'nan')"
    has_value = (
        f"lower({_strip_symbols_sql(f'raw.{column}', fmt)}) NOT IN {null_tokens}"
    )
    return f"coalesce({has_value} AND t.{column} IS NULL, false)"


def typed(table: str) -> str:
    columns = ", ".join(
        f"{parse_value_sql(name, fmt)} AS {name}" for name, fmt in ALL_FORMATS.items()
    )
    return f"SELECT * REPLACE ({columns}) FROM {table}"


VALID_SALE_PREDICATE = (
    "sold_price BETWEEN 1e4 AND 1e8 AND coalesce(lot_size BETWEEN 10 AND 1e4, true)"
)

# Shared WITH clause; queries append more CTEs or their final SELECT.
WITH_SALES = f"""
WITH typed AS MATERIALIZED ({typed("house_sales")}),
labelled AS (SELECT *, log10(sold_price) AS label FROM typed WHERE {VALID_SALE_PREDICATE}),
split AS (
    SELECT *, if(sold_on < DATE '2021-02-15', 'train', 'test') AS split_name
    FROM labelled WHERE sold_on BETWEEN DATE '2020-06-01' AND DATE '2021-02-28'),
train AS (SELECT * FROM split WHERE split_name = 'train'),
test AS (SELECT * FROM split WHERE split_name = 'test')"""
