"""DuckDB SQL equivalents of the exact data profiling queries."""

from tablewright.plans.houses import TEXT_COLUMNS
from tablewright.plans.houses_sql import (
    ALL_FORMATS,
    AMOUNT_FORMATS,
    NUMERIC_FORMATS,
    WITH_SALES,
    render_each,
    junk,
    parse_value_sql,
    trim_sql,
)

_UNION = " UNION ALL "
_COLUMN_NAMES = f"SELECT unnest({TEXT_COLUMNS}) AS column_name"
_UNPIVOT_TEMPLATE = "SELECT row_id, '{0}' AS column_name, {0} AS value FROM house_sales"
_UNPIVOTED_VALUES = render_each(_UNPIVOT_TEMPLATE, TEXT_COLUMNS, _UNION)
_PARSED_NULLS_TEMPLATE = (
    "SELECT '{0}' AS column_name, count(*) - count({0}) AS n_after FROM typed"
)

TEXT_PROFILE = f"""
WITH counts AS (
    SELECT column_name, value, count(*) AS n FROM ({_UNPIVOTED_VALUES}) WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS n, count(value) AS n_unique,
    first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM ({_COLUMN_NAMES}) LEFT JOIN counts USING (column_name) GROUP BY column_name
"""

NUMERIC_PROFILE = WITH_SALES + render_each(
    """
SELECT '{0}' AS column_name, count({0}) AS n, count(*) - count({0}) AS n_missing,
    avg({0}) AS mean_value, stddev_samp({0}) AS stddev_value, min({0}) AS min_value,
    quantile_cont({0}, 0.25) AS p25, quantile_cont({0}, 0.5) AS p50,
    quantile_cont({0}, 0.75) AS p75, max({0}) AS max_value
FROM typed""",
    NUMERIC_FORMATS,
    _UNION,
)

SPARSE_COLUMNS = f"""
SELECT column_name, count(row_id) AS n_rows, count(row_id) - count(value) AS n_null,
    count(*) FILTER ({trim_sql("value")} = '') AS n_blank,
    n_null / nullif(n_rows, 0) AS null_share, 10 * n_null > 3 * n_rows AS is_sparse
FROM ({_COLUMN_NAMES}) LEFT JOIN ({_UNPIVOTED_VALUES}) USING (column_name) GROUP BY column_name
"""

PRUNED_SCHEMA = f"""{WITH_SALES},
amounts AS ({render_each(_PARSED_NULLS_TEMPLATE, AMOUNT_FORMATS, _UNION)})
SELECT column_name,
    (row_number() OVER (ORDER BY list_position({TEXT_COLUMNS}, column_name)))::INT AS column_no,
    if(n_after IS NULL, 'string', 'double') AS data_type,
    raw.n_null AS n_null_raw, coalesce(n_after, raw.n_null) AS n_null
FROM ({SPARSE_COLUMNS}) raw LEFT JOIN amounts USING (column_name) WHERE NOT is_sparse
"""

ROWS_PER_STAGE = f"""{WITH_SALES},
priced AS (
    SELECT 'baseline' AS recipe, sold_on, DATE '2021-01-01' AS train_start
    FROM typed WHERE sold_price BETWEEN 9999 AND 99999999
    UNION ALL SELECT 'cleaned', sold_on, DATE '2020-06-01' FROM labelled),
members AS (
    SELECT unnest(['baseline', 'cleaned']) AS recipe, 'raw' AS stage FROM typed
    UNION ALL
    SELECT 'cleaned', if(lot_size < 10 OR lot_size > 1e4, 'lot_outliers', 'lot_kept') FROM typed
    UNION ALL SELECT recipe, 'priced' FROM priced
    UNION ALL SELECT recipe, CASE
        WHEN sold_on IS NULL THEN 'undated'
        WHEN sold_on BETWEEN train_start AND DATE '2021-02-14' THEN 'train'
        WHEN sold_on BETWEEN DATE '2021-02-15' AND DATE '2021-02-28' THEN 'test'
        ELSE 'unused' END FROM priced),
stages AS (
    SELECT recipe, unnest(['raw', 'priced', 'train', 'test', 'undated', 'unused'] || more) AS stage
    FROM (VALUES ('baseline', []), ('cleaned', ['lot_outliers', 'lot_kept'])) t(recipe, more))
SELECT recipe, stage, count(members.stage) AS n_rows
FROM stages LEFT JOIN members USING (recipe, stage) GROUP BY recipe, stage
"""

LOT_OUTLIERS_BY_HOME_TYPE = f"""{WITH_SALES}
SELECT coalesce(home_type, '(missing)') AS home_type, upper_bound, count(*) AS n_rows,
    count(*) - count(lot_size) AS n_missing, count(*) FILTER (lot_size < 10) AS n_low,
    count(*) FILTER (lot_size > upper_bound) AS n_high, (n_low + n_high) / n_rows AS outlier_share
FROM (SELECT *, unnest([10000, 43560, 435600]) AS upper_bound FROM typed) GROUP BY 1, 2
"""

INVALID_VALUES = WITH_SALES + _UNION.join(
    f"""
SELECT '{name}' AS column_name, raw.{name} AS raw_value, '{fmt}' AS value_form, count(*) AS n,
    min(row_id) AS first_row_id
FROM typed t JOIN house_sales raw USING (row_id) WHERE {junk(name)} GROUP BY raw.{name}"""
    for name, fmt in ALL_FORMATS.items()
)

FEATURE_TYPES = f"""{WITH_SALES},
cells AS (
    SELECT column_name, {trim_sql("value")} AS v FROM ({_UNPIVOTED_VALUES})
    WHERE v <> '' AND row_id IN (SELECT row_id FROM typed WHERE sold_on < DATE '2021-02-15')),
counts AS (
    SELECT column_name, count(v) AS n, count(DISTINCT v) AS n_distinct,
        count({parse_value_sql("v", "number")}) AS n_number, count({parse_value_sql("v", "date")}) AS n_date,
        count({parse_value_sql("v", "money")}) AS n_money, count({parse_value_sql("v", "area")}) AS n_area
    FROM ({_COLUMN_NAMES}) LEFT JOIN cells USING (column_name)
    WHERE column_name <> 'sold_price' GROUP BY column_name)
SELECT column_name, CASE
        WHEN n_distinct < 2 THEN 'unusable'
        WHEN 10 * n_number >= 9 * n THEN 'number' WHEN 10 * n_date >= 9 * n THEN 'date'
        WHEN 10 * n_money >= 9 * n THEN 'money' WHEN 10 * n_area >= 9 * n THEN 'area'
        WHEN 2 * n_distinct > n THEN 'text' ELSE 'category' END AS kind,
    * EXCLUDE (column_name)
FROM counts
"""
