"""DuckDB SQL equivalents of the queries that evaluate stored price estimates."""

from tablewright.plans.houses_sql import WITH_SALES

WITH_ERRORS = f"""{WITH_SALES},
newest AS (
    SELECT model_name, row_id, if(isfinite(log_price), log_price, NULL) AS prediction
    FROM price_estimates
    QUALIFY row_number() OVER (PARTITION BY model_name, row_id ORDER BY estimate_id DESC) = 1),
errors AS (
    SELECT *, prediction - label AS error FROM newest JOIN test USING (row_id)
    WHERE prediction IS NOT NULL)"""

ALIGNED_ESTIMATES = f"""{WITH_ERRORS},
expected AS (
    SELECT unnest((SELECT list(DISTINCT model_name) FROM newest)) AS model_name, row_id, label
    FROM test)
SELECT model_name, row_id, if(prediction IS NULL, 'no_estimate', 'paired') AS status, label,
    prediction, prediction - label AS residual
FROM expected LEFT JOIN newest USING (model_name, row_id)
UNION ALL
SELECT model_name, row_id, 'no_sale', NULL, prediction, NULL
FROM newest ANTI JOIN house_sales USING (row_id)
"""

MODEL_RANKING = f"""{WITH_ERRORS},
scores AS (
    SELECT model_name, (SELECT count(*) FROM test) AS n_test, count(error) AS n,
        sqrt(avg(error * error)) AS rmsle_paired, avg(error) AS bias
    FROM (SELECT DISTINCT model_name FROM newest) LEFT JOIN errors USING (model_name)
    GROUP BY model_name)
SELECT model_name, n_test, n_test - n AS n_missing, if(n = n_test, rmsle_paired, NULL) AS rmsle,
    rmsle_paired, bias,
    (row_number() OVER (ORDER BY round(rmsle, 9) NULLS LAST, round(rmsle_paired, 9) NULLS LAST,
        model_name))::INT AS model_rank
FROM scores
"""

SEGMENT_ERRORS = f"""{WITH_ERRORS},
segments AS (
    SELECT model_name, error, unnest(['home_type', 'zip_code', 'price_band']) AS segment_kind,
        unnest([home_type, zip_code, floor(label)::INT::VARCHAR]) AS name
    FROM errors)
SELECT model_name, segment_kind, coalesce(name, '(missing)') AS segment, count(*) AS n,
    sqrt(avg(error * error)) AS rmsle, avg(error) AS bias
FROM segments GROUP BY 1, 2, 3
"""

WORST_ESTIMATES = f"""{WITH_ERRORS}
SELECT model_name,
    (row_number() OVER (PARTITION BY model_name ORDER BY round(abs(error), 9) DESC, row_id))::INT
        AS error_rank,
    row_id, raw.sold_price AS raw_sold_price, label, prediction,
    error * error / nullif(sum(error * error) OVER (PARTITION BY model_name), 0) AS error_share
FROM errors JOIN house_sales raw USING (row_id) QUALIFY error_rank <= 20
"""

MODEL_PAIRS = f"""{WITH_ERRORS},
pairs AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, a.error * a.error AS aa,
        b.error * b.error AS bb, aa - bb AS d
    FROM errors a JOIN errors b ON a.row_id = b.row_id AND a.model_name < b.model_name)
SELECT model_a, model_b, count(*) AS n, sqrt(avg(aa)) AS rmsle_a, sqrt(avg(bb)) AS rmsle_b,
    if(min(d) < max(d), avg(d) / (stddev_samp(d) / sqrt(n)), NULL) AS t_value
FROM pairs GROUP BY model_a, model_b
"""
