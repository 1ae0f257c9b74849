"""DuckDB SQL equivalents of the mean-based baseline price models."""

from tablewright.plans.houses_sql import WITH_SALES

TYPE_MEAN_ERRORS = f"""{WITH_SALES},
means AS (
    SELECT coalesce(home_type, '(missing)') AS name, count(*) AS n, avg(label) AS mean
    FROM train GROUP BY 1),
guessed AS (
    SELECT coalesce(home_type, '(missing)') AS home_type, label, coalesce(n, 0) AS n_train,
        coalesce(mean, (SELECT avg(label) FROM train)) AS prediction
    FROM test LEFT JOIN means ON name = coalesce(test.home_type, '(missing)'))
SELECT home_type, n_train, count(*) AS n_test, prediction,
    sqrt(avg((prediction - label) ^ 2)) AS rmsle
FROM guessed GROUP BY home_type, n_train, prediction
"""

ERRORS_PER_LAUNCH = f"""{WITH_SALES},
tested AS (
    SELECT *,
        DATE '2021-02-15' - (14 * ceil((DATE '2021-02-15' - sold_on) / 14))::INT AS launch_date
    FROM labelled WHERE sold_on < DATE '2021-03-01'),
trained AS (
    SELECT launch_date, home_type, zip_code, label
    FROM (SELECT DISTINCT launch_date FROM tested)
    JOIN labelled ON sold_on BETWEEN launch_date - 259 AND launch_date - 1),
overall AS (SELECT launch_date, count(*) AS n_train, avg(label) AS mean FROM trained GROUP BY ALL),
types AS (SELECT launch_date, home_type, avg(label) AS type_mean FROM trained GROUP BY ALL),
zips AS (SELECT launch_date, zip_code, avg(label) AS zip_mean FROM trained GROUP BY ALL),
guessed AS (
    SELECT launch_date, n_train, label,
        unnest(['global_mean', 'type_mean', 'zip_mean']) AS model_name,
        unnest([mean, coalesce(type_mean, mean), coalesce(zip_mean, mean)]) AS guess
    FROM tested JOIN overall USING (launch_date) LEFT JOIN types USING (launch_date, home_type)
    LEFT JOIN zips USING (launch_date, zip_code))
SELECT launch_date, model_name, n_train, count(*) AS n_test, sqrt(avg((guess - label) ^ 2)) AS rmsle
FROM guessed GROUP BY ALL
"""

COMPARABLE_PRICES = f"""{WITH_SALES},
nearest AS (
    SELECT t.row_id, c.row_id AS other_id, c.label AS other_label,
        row_number() OVER (PARTITION BY t.row_id
            ORDER BY abs(t.livable_area - c.livable_area), c.sold_on DESC, c.row_id) AS place
    FROM test t JOIN train c USING (zip_code, home_type)
    WHERE t.livable_area > 0 AND c.livable_area > 0 QUALIFY place <= 5)
SELECT row_id, label, count(place)::INT AS n_comparables,
    arg_min(other_id, place) AS nearest_row_id,
    coalesce(avg(other_label), (SELECT avg(label) FROM train)) AS prediction
FROM test LEFT JOIN nearest USING (row_id) GROUP BY row_id, label
"""
