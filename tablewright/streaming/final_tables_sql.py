"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from tablewright.plans.cleaning_sql import LATEST_RESCRAPES
from tablewright.plans.demand_sql import WITH_DAYS
from tablewright.plans.estimates_sql import WITH_ERRORS
from tablewright.plans.houses import TEXT_COLUMNS
from tablewright.plans.houses_sql import VALID_SALE_PREDICATE, render_each, typed

CLEANED_RESCRAPES = f"""
WITH winners AS ({LATEST_RESCRAPES})
SELECT row_id, scrape_id, log10(sold_price) AS label, sold_on, home_type, listed_price,
    annual_tax_amount, livable_area, lot_size
FROM ({typed("winners")}) WHERE {VALID_SALE_PREDICATE}
"""

DAILY_NULL_COUNTS = f"""
WITH cells AS (
    SELECT make_timestamp(epoch_us(scraped_at))::DATE AS scrape_day,
        unnest({TEXT_COLUMNS}) AS column_name, unnest([{render_each("{0}", TEXT_COLUMNS)}]) AS value
    FROM (SELECT DISTINCT * FROM house_rescrapes))
SELECT scrape_day, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
    10 * n_null > 3 * n_rows AS is_sparse
FROM cells GROUP BY scrape_day, column_name
"""

DAILY_LAUNCH_ERRORS = f"""{WITH_ERRORS},
daily AS (
    SELECT model_name, sold_on, count(*) AS n, sum(error * error) AS squares
    FROM errors GROUP BY ALL)
SELECT model_name, sold_on, n, sqrt(squares / n) AS rmsle,
    (sum(n) OVER so_far)::BIGINT AS n_to_date,
    sqrt(sum(squares) OVER so_far / n_to_date) AS rmsle_to_date
FROM daily WINDOW so_far AS (PARTITION BY model_name ORDER BY sold_on)
"""

WEEKLY_UNITS = f"""{WITH_DAYS}
SELECT store_id, item_id, date_trunc('week', sale_date)::DATE AS week_start,
    sum(units)::BIGINT AS units, count(*)::INT AS n_days
FROM days GROUP BY 1, 2, 3
"""
