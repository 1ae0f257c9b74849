"""DuckDB SQL equivalents of the exploratory analysis queries."""

from itertools import combinations

from tablewright.plans.houses_sql import FEATURES, WITH_SALES, render_each

PRICE_BINS = f"""{WITH_SALES},
bins AS (
    SELECT floor(10 * log10(sold_price))::INT AS bin_no, count(*) AS n,
        count(*) FILTER (sold_price BETWEEN 1e4 AND 1e8) AS n_kept,
        min(sold_price) AS min_price, max(sold_price) AS max_price
    FROM typed WHERE sold_price > 0 GROUP BY 1)
SELECT *, n / sum(n) OVER () AS row_share,
    sum(n) OVER (ORDER BY bin_no) / sum(n) OVER () AS cumulative_share
FROM bins
"""

PRICE_PER_SQFT_BY_SEGMENT = f"""{WITH_SALES},
segments AS (
    SELECT sold_price / livable_area AS x,
        unnest(['home_type', 'zip_code', 'sale_year', 'all']) AS segment_kind,
        unnest([home_type, zip_code, year(sold_on)::VARCHAR, 'all']) AS name
    FROM labelled WHERE livable_area > 0)
SELECT segment_kind, coalesce(name, '(missing)') AS segment, count(*) AS n, avg(x) AS mean_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75
FROM segments GROUP BY 1, 2
"""

LOCAL_OUTLIERS = f"""{WITH_SALES},
sized AS (
    SELECT row_id, zip_code, home_type, sold_price / livable_area AS x
    FROM labelled WHERE livable_area > 0),
fences AS (
    SELECT zip_code, home_type, count(*) AS n_group, quantile_cont(x, 0.25) AS q1,
        quantile_cont(x, 0.75) AS q3
    FROM sized GROUP BY ALL HAVING n_group >= 8)
SELECT row_id, zip_code, home_type, if(x < q1, 'low', 'high') AS side, n_group,
    x AS price_per_sqft, q1, q3
FROM sized JOIN fences USING (zip_code, home_type)
WHERE greatest(q1 - x, x - q3) > 1.5 * (q3 - q1) + 0.000001
"""

_CORRELATION_TEMPLATE = """
SELECT '{0}' AS column_a, '{1}' AS column_b, count(*) AS n,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
    if(pearson IS NOT NULL AND 'label' IN ('{0}', '{1}'), corr(x_rank, y_rank), NULL) AS spearman
FROM (
    SELECT {0} AS x, {1} AS y,
        rank() OVER (ORDER BY {0}) + count(*) OVER (ORDER BY {0}) AS x_rank,
        rank() OVER (ORDER BY {1}) + count(*) OVER (ORDER BY {1}) AS y_rank
    FROM labelled WHERE {0} IS NOT NULL AND {1} IS NOT NULL)"""

CORRELATIONS = WITH_SALES + " UNION ALL ".join(
    _CORRELATION_TEMPLATE.format(*pair)
    for pair in combinations(sorted(["label", "tax_assessed_value", *FEATURES]), 2)
)

_DRIFT_TEMPLATE = """
SELECT '{0}' AS feature, (SELECT count({0}) FROM train) AS n_train,
    (SELECT count({0}) FROM test) AS n_test,
    (SELECT avg(({0} IS NULL)::INT) FROM train) AS missing_train,
    (SELECT avg(({0} IS NULL)::INT) FROM test) AS missing_test, max(abs(gap)) AS max_gap
FROM (
    SELECT sum(a) OVER (ORDER BY x) / nullif(sum(a) OVER (), 0)
        - sum(b) OVER (ORDER BY x) / nullif(sum(b) OVER (), 0) AS gap
    FROM (
        SELECT {0} AS x, count(*) FILTER (split_name = 'train') AS a, count(*) - a AS b
        FROM split WHERE {0} IS NOT NULL GROUP BY x))"""

DRIFT = WITH_SALES + render_each(_DRIFT_TEMPLATE, ["label", *FEATURES], " UNION ALL ")

LEAKED_HOMES = f"""{WITH_SALES}
SELECT test.row_id, home_id, count(*) AS n_train_rows,
    min(test.sold_on - train.sold_on)::INT AS days_apart,
    bool_or(test.sold_price = train.sold_price) AS same_price
FROM test JOIN train USING (home_id) GROUP BY ALL
"""
