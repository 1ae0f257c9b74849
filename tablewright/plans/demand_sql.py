"""DuckDB SQL equivalents of the demand queries that have exact results."""

WITH_DAYS = """
WITH days AS (
    SELECT store_id, item_id, sale_date, units FROM demand_history
    WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND sale_date IS NOT NULL AND units >= 0
    QUALIFY row_number() OVER (
        PARTITION BY store_id, item_id, sale_date ORDER BY loaded_at DESC, units DESC) = 1)"""

GAP_FILLED_SERIES = f"""{WITH_DAYS},
calendar AS (
    SELECT store_id, item_id,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM days GROUP BY store_id, item_id)
SELECT c.*, if(c.sale_date = d.sale_date, d.units, NULL) AS units, d.units AS filled_units,
    (c.sale_date - d.sale_date)::INT AS days_stale
FROM calendar c ASOF JOIN days d
    ON c.store_id = d.store_id AND c.item_id = d.item_id AND c.sale_date >= d.sale_date
"""

LAGGED_UNITS = f"""{WITH_DAYS},
lagged AS (
    SELECT store_id, item_id, sale_date + lag::INT AS sale_date, lag, units AS earlier
    FROM (SELECT *, unnest(range(91, 119) || [364]) AS lag FROM days))
SELECT store_id, item_id, sale_date, units, (isodow(sale_date) - 1)::INT AS sale_weekday,
    month(sale_date)::INT AS sale_month, max(earlier) FILTER (lag = 91) AS lag_91,
    max(earlier) FILTER (lag = 364) AS lag_364, (count(*) FILTER (lag <= 118))::INT AS n_28,
    avg(earlier) FILTER (lag <= 118) AS mean_28
FROM days LEFT JOIN lagged USING (store_id, item_id, sale_date) GROUP BY ALL
"""

SEASONAL_FORECASTS = f"""{WITH_DAYS},
series AS (SELECT store_id, item_id, avg(units) AS usual FROM days GROUP BY ALL),
items AS (SELECT item_id, avg(units) AS item_mean FROM days GROUP BY ALL),
rated AS (SELECT * FROM days JOIN series USING (store_id, item_id)),
weekdays AS (
    SELECT isodow(sale_date) AS dow, sum(units) / nullif(sum(usual), 0) AS by_weekday
    FROM rated GROUP BY 1),
months AS (
    SELECT item_id, month(sale_date) AS moy, sum(units) / nullif(sum(usual), 0) AS by_month
    FROM rated GROUP BY 1, 2),
requests AS (
    SELECT *, isodow(sale_date) AS dow, month(sale_date) AS moy,
        (SELECT avg(units) FROM days) AS overall,
        store_id IS NOT NULL AND item_id IS NOT NULL AND sale_date IS NOT NULL AS is_whole
    FROM demand_requests)
SELECT request_id,
    if(is_whole, coalesce(usual, item_mean, overall, 0), NULL) AS base_units,
    if(is_whole, coalesce(by_weekday, 1), NULL) AS weekday_factor,
    if(is_whole, coalesce(by_month, 1), NULL) AS month_factor,
    base_units * weekday_factor * month_factor AS forecast
FROM requests LEFT JOIN series USING (store_id, item_id) LEFT JOIN items USING (item_id)
LEFT JOIN weekdays USING (dow) LEFT JOIN months USING (item_id, moy)
"""

SMOOTHED_LEVELS = f"""{WITH_DAYS},
series AS (
    SELECT store_id, item_id, count(*) AS n_days,
        list([units::DOUBLE, 0] ORDER BY sale_date) AS steps,
        unnest([0.05, 0.1, 0.2, 0.4, 0.8]::DOUBLE[]) AS alpha
    FROM days GROUP BY store_id, item_id),
fits AS (
    SELECT *, list_reduce(
        steps, lambda s, x: [s[1] + alpha * (x[1] - s[1]), s[2] + (x[1] - s[1]) ^ 2]) AS fit
    FROM series),
tied AS (
    SELECT * FROM fits QUALIFY fit[2] <= min(fit[2]) OVER (PARTITION BY store_id, item_id) + 1e-9)
SELECT store_id, item_id, n_days, alpha, if(fit[1] < 1e-6, 0, fit[1]) AS next_forecast,
    sqrt(fit[2] / nullif(n_days - 1, 0)) AS rmse
FROM tied QUALIFY alpha = min(alpha) OVER (PARTITION BY store_id, item_id)
"""
