"""DuckDB SQL equivalents of the queries in ``cleaning``."""

from tablewright.plans.houses import MONEY_COLUMNS, TEXT_COLUMNS
from tablewright.plans.houses_sql import WITH_SALES, render_each, junk, parse_value_sql
from tablewright.plans.profiles_sql import SPARSE_COLUMNS

_DESCRIPTION_COLUMNS = "raw.home_type, raw.year_built, raw.bedrooms, raw.bathrooms"

MONEY_IN_DOLLARS = f"""{WITH_SALES}
SELECT row_id, {render_each("t.{0}", MONEY_COLUMNS)},
    {" + ".join(junk(name) + "::INT" for name in MONEY_COLUMNS)} AS n_junk
FROM typed t JOIN house_sales raw USING (row_id)
"""

AREAS_IN_SQUARE_FEET = f"""{WITH_SALES}
SELECT row_id, t.livable_area, t.lot_size,
    coalesce(contains(raw.lot_size, 'Acres'), false) AS lot_in_acres,
    coalesce(t.lot_size < 10 OR t.lot_size > 1e4, false) AS lot_outlier,
    {junk("livable_area")}::INT + {junk("lot_size")}::INT AS n_junk
FROM typed t JOIN house_sales raw USING (row_id)
"""

SALE_DATE_PARTS = f"""{WITH_SALES}
SELECT row_id, sold_on, year(sold_on)::INT AS sale_year, month(sold_on)::INT AS sale_month,
    day(sold_on)::INT AS sale_day, (isodow(sold_on) - 1)::INT AS sale_weekday,
    (sold_on - DATE '1970-01-01')::INT AS epoch_day
FROM typed
"""

CLEANED_TABLE = f"""{WITH_SALES}
SELECT row_id, {render_each("t.{0}", MONEY_COLUMNS)}, t.livable_area, t.lot_size, t.sold_on, {_DESCRIPTION_COLUMNS},
    (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name), '') FROM ({SPARSE_COLUMNS})
     WHERE is_sparse AND column_name NOT IN ({render_each("'{0}'", MONEY_COLUMNS)}, 'livable_area', 'lot_size',
        'sold_on', 'home_type', 'year_built', 'bedrooms', 'bathrooms')) AS dropped_columns
FROM typed t JOIN house_sales raw USING (row_id)
WHERE t.lot_size IS NULL OR t.lot_size BETWEEN 10 AND 1e4
"""

BASELINE_SPLIT = f"""{WITH_SALES}
SELECT row_id, if(t.sold_on < DATE '2021-02-15', 'train', 'test') AS split_name,
    log10(t.sold_price + 1) AS label, t.sold_on, {_DESCRIPTION_COLUMNS}
FROM typed t JOIN house_sales raw USING (row_id)
WHERE t.sold_price BETWEEN 9999 AND 99999999
    AND t.sold_on BETWEEN DATE '2021-01-01' AND DATE '2021-02-28'
"""

CLEANED_SPLIT = f"""{WITH_SALES}
SELECT row_id, split_name, label, s.listed_price, s.annual_tax_amount, s.sold_on, {_DESCRIPTION_COLUMNS},
    s.livable_area, s.lot_size
FROM split s JOIN house_sales raw USING (row_id)
"""

DEDUPLICATED_SALES = f"""
WITH scrapes AS (
    SELECT row_id, home_id, {parse_value_sql("sold_on", "date")} AS day,
        {render_each("({0} IS NULL)::INT", TEXT_COLUMNS, " + ")} AS n_null,
        if(home_id IS NULL OR day IS NULL, [{render_each("{0}", TEXT_COLUMNS)}], []) AS whole_text
    FROM house_sales)
SELECT first(row_id ORDER BY n_null, row_id DESC) AS row_id, home_id, day AS sold_on,
    count(*) AS n_copies
FROM scrapes GROUP BY home_id, day, whole_text
"""

LATEST_RESCRAPES = """
SELECT * FROM house_rescrapes
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY scraped_at DESC, scrape_id DESC) = 1
"""

MERGED_SALES = f"""
WITH winners AS ({LATEST_RESCRAPES})
SELECT row_id, scrape_id,
    if(row_id IN (SELECT row_id FROM house_sales), 'updated', 'inserted') AS outcome,
    home_id, sold_price, sold_on, listed_price, lot_size
FROM winners
UNION ALL
SELECT row_id, NULL, 'kept', home_id, sold_price, sold_on, listed_price, lot_size
FROM house_sales ANTI JOIN winners USING (row_id)
"""
