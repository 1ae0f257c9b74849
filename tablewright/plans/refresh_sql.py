"""DuckDB SQL equivalent of the train/test split produced by ``refresh``."""

from tablewright.plans.houses import TEXT_COLUMNS
from tablewright.plans.houses_sql import (
    VALID_SALE_PREDICATE,
    render_each,
    parse_value_sql,
    typed,
)

REFRESHED_SPLIT = f"""
WITH newest AS (
    SELECT * FROM house_rescrapes
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY scraped_at DESC, scrape_id DESC) = 1),
merged AS (
    SELECT * FROM newest
    UNION ALL BY NAME SELECT * FROM house_sales ANTI JOIN newest USING (row_id)),
keyed AS (
    SELECT *, {parse_value_sql("sold_on", "date")} AS day, [{render_each("{0}", TEXT_COLUMNS)}] AS texts,
        if(home_id IS NULL OR day IS NULL, texts, [home_id, day::VARCHAR]) AS sale
    FROM merged),
kept AS (
    SELECT *, count(*) OVER (PARTITION BY sale) AS n_copies FROM keyed
    QUALIFY row_number() OVER (PARTITION BY sale ORDER BY list_count(texts) DESC, row_id DESC) = 1),
typed AS MATERIALIZED ({typed("kept")})
SELECT row_id, if(sold_on < DATE '2021-02-15', 'train', 'test') AS split_name, scrape_id, n_copies,
    log10(sold_price) AS label
FROM typed WHERE {VALID_SALE_PREDICATE} AND sold_on BETWEEN DATE '2020-06-01' AND DATE '2021-02-28'"""
