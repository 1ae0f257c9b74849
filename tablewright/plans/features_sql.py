"""DuckDB SQL equivalents of the feature queries that have exact results."""

from tablewright.plans.houses_sql import FEATURES, WITH_SALES, render_each, trim_sql

_CODE_TEMPLATE = """coalesce((
    SELECT code FROM (
        SELECT {0} AS level, row_number() OVER (ORDER BY count(*) DESC, {0}) AS code
        FROM train WHERE {0} IS NOT NULL GROUP BY {0})
    WHERE level = split.{0} AND code <= 30), 0)::INT AS {0}_code"""

CATEGORY_CODES = f"""{WITH_SALES}
SELECT row_id, split_name, {render_each(_CODE_TEMPLATE, ["home_type", "city", "zip_code", "heating"])} FROM split
"""

MEDIAN_IMPUTED_FEATURES = f"""{WITH_SALES}
SELECT row_id, split_name,
    {render_each("coalesce({0}, (SELECT quantile_disc({0}, 0.5) FROM train), 0) AS {0}", FEATURES)},
    {render_each("split.{0} IS NULL AS {0}_missing", FEATURES)}
FROM split
"""

STANDARD_SCORES = f"""{WITH_SALES},
cells AS (UNPIVOT split ON {render_each("{0}", FEATURES)} INTO NAME feature VALUE x),
bounds AS (
    SELECT feature, quantile_cont(x, 0.01) AS low, quantile_cont(x, 0.99) AS high
    FROM cells WHERE split_name = 'train' GROUP BY feature),
clipped AS (SELECT *, least(greatest(x, low), high) AS c FROM cells JOIN bounds USING (feature)),
moments AS (
    SELECT feature, avg(c) AS mean, stddev_pop(c) AS deviation
    FROM clipped WHERE split_name = 'train' GROUP BY feature HAVING min(c) < max(c)),
scores AS (
    SELECT row_id, feature, (c - mean) / deviation AS z FROM clipped JOIN moments USING (feature))
SELECT row_id, split_name, {render_each("coalesce(max(z) FILTER (feature = '{0}'), 0) AS {0}_z", FEATURES)}
FROM split LEFT JOIN scores USING (row_id) GROUP BY row_id, split_name
"""

ZIP_PRICE_LEVELS = f"""{WITH_SALES}
SELECT s.row_id, s.split_name, count(peer.label) AS n_peers,
    (coalesce(sum(peer.label), 0) + 20 * (SELECT avg(label) FROM train)) / (n_peers + 20)
        AS zip_level
FROM split s LEFT JOIN train peer ON peer.zip_code = s.zip_code AND peer.row_id <> s.row_id
GROUP BY s.row_id, s.split_name
"""

AMENITY_TERMS = f"""{WITH_SALES},
lists AS (UNPIVOT split ON appliances, heating, parking INTO NAME column_name VALUE list),
held AS (
    SELECT DISTINCT row_id, split_name, column_name, lower({trim_sql("part")}) AS term
    FROM (SELECT *, unnest(string_split(list, ',')) AS part FROM lists) WHERE term <> ''),
vocabulary AS (
    SELECT column_name, term, count(*) AS n_train FROM held WHERE split_name = 'train'
    GROUP BY ALL HAVING 100 * n_train >= (SELECT count(*) FROM train))
SELECT row_id, column_name, term, n_train FROM held JOIN vocabulary USING (column_name, term)
"""

SUMMARY_TERM_COUNTS = rf"""{WITH_SALES},
texts AS (
    SELECT row_id, split_name, regexp_extract_all(lower(summary), '[\p{{L}}\p{{Nd}}]+') AS w
    FROM split),
counts AS (
    SELECT row_id, split_name, term, count(*) AS n FROM (
        SELECT row_id, split_name, unnest(w) AS term FROM texts
        UNION ALL
        SELECT row_id, split_name, unnest(w) || ' ' || unnest(w[2:]) FROM texts)
    WHERE term IS NOT NULL GROUP BY ALL),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS term_no
    FROM counts WHERE split_name = 'train' GROUP BY term)
SELECT row_id, term, term_no, n FROM counts JOIN vocabulary USING (term) WHERE term_no <= 500
"""

RECENT_PRICE_LEVELS = f"""{WITH_SALES},
dated AS (SELECT row_id, zip_code, sold_on, label FROM labelled WHERE sold_on IS NOT NULL),
market AS (
    SELECT d.sold_on, count(label) AS n_market, avg(label) AS market_level
    FROM (SELECT DISTINCT sold_on FROM dated) d
    LEFT JOIN dated r ON r.sold_on BETWEEN d.sold_on - 90 AND d.sold_on - 1 GROUP BY ALL),
nearby AS (
    SELECT d.zip_code, d.sold_on, count(*) AS n, avg(label) AS zip_level
    FROM (SELECT DISTINCT zip_code, sold_on FROM dated) d
    JOIN dated r ON r.zip_code = d.zip_code AND d.sold_on - r.sold_on BETWEEN 1 AND 90 GROUP BY ALL)
SELECT row_id, sold_on, coalesce(n, 0) AS n_zip, zip_level, n_market, market_level
FROM dated JOIN market USING (sold_on) LEFT JOIN nearby USING (zip_code, sold_on)
"""

PREVIOUS_SALES = f"""{WITH_SALES}
SELECT s.row_id, first(p.row_id ORDER BY p.sold_on DESC, p.row_id DESC) AS previous_row_id,
    first(p.label ORDER BY p.sold_on DESC, p.row_id DESC) AS previous_label,
    min(s.sold_on - p.sold_on)::INT AS days_since, count(DISTINCT p.sold_on) AS n_earlier
FROM labelled s LEFT JOIN labelled p ON p.home_id = s.home_id AND p.sold_on < s.sold_on
WHERE s.sold_on IS NOT NULL GROUP BY s.row_id
"""

PEER_IMPUTED_AREAS = f"""{WITH_SALES},
usable AS (SELECT * FROM train WHERE livable_area > 0),
by_zip_type AS (
    SELECT zip_code, home_type, quantile_disc(livable_area, 0.5) AS near
    FROM usable GROUP BY ALL HAVING count(*) >= 5),
by_type AS (
    SELECT home_type, quantile_disc(livable_area, 0.5) AS alike
    FROM usable GROUP BY ALL HAVING count(*) >= 5),
choices AS (
    SELECT row_id, if(livable_area > 0, livable_area, NULL) AS own, near, alike,
        (SELECT quantile_disc(livable_area, 0.5) FROM usable) AS overall
    FROM split LEFT JOIN by_zip_type USING (zip_code, home_type)
    LEFT JOIN by_type USING (home_type))
SELECT row_id, coalesce(own, near, alike, overall) AS livable_area,
    CASE WHEN own IS NOT NULL THEN 'own' WHEN near IS NOT NULL THEN 'zip_type'
        WHEN alike IS NOT NULL THEN 'type' WHEN overall IS NOT NULL THEN 'all'
        ELSE 'none' END AS fill_source
FROM choices
"""
