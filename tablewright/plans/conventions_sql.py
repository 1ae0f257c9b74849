"""DuckDB SQL equivalents of the queries in ``conventions``."""

from tablewright.plans.houses_sql import render_each, trim_sql

_CATEGORICAL_COLUMNS = ["home_type", "city", "zip_code"]
_UNPIVOT_TEMPLATE = "SELECT row_id, '{0}' AS name, {0} AS raw FROM house_sales"

DATES_BY_RANKED_FORMAT = f"""
WITH texts AS (
    SELECT row_id, column_name, {trim_sql("raw")} AS text
    FROM (UNPIVOT house_sales ON sold_on, listed_on, last_sold_on INTO NAME column_name VALUE raw)
    WHERE text <> ''),
formats(place, date_format, shape, y, m, d) AS (VALUES
    (1, 'mdy', '[0-9][0-9]?/[0-9][0-9]?/([0-9][0-9]){{1,2}}', 3, 1, 2),
    (2, 'dmy', '[0-9][0-9]?/[0-9][0-9]?/([0-9][0-9]){{1,2}}', 3, 2, 1),
    (3, 'ymd', '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?', 1, 2, 3),
    (4, 'month_year', '[A-Za-z]{{3}} [0-9]{{4}}', 2, 1, 3)),
readings AS (
    SELECT row_id, column_name, place, date_format,
        if(regexp_full_match(text, shape), regexp_split_to_array(text, '[/ -]'), NULL) AS fields,
        CASE WHEN length(fields[y]) = 4 THEN '' WHEN fields[y] >= '69' THEN '19' ELSE '20' END
            || fields[y] AS full_year,
        list_position(
            string_split('jan feb mar apr may jun jul aug sep oct nov dec', ' '), lower(fields[m])
        )::VARCHAR AS named_month,
        TRY_CAST(nullif(full_year, '0000') || '-' || coalesce(named_month, fields[m]) || '-'
            || coalesce(fields[d], '1') AS DATE) AS parsed
    FROM texts, formats),
ranks AS (
    SELECT column_name, place,
        row_number() OVER (PARTITION BY column_name ORDER BY count(parsed) DESC, place) AS rank
    FROM readings GROUP BY column_name, place)
SELECT row_id, column_name,
    arg_min(date_format, rank) FILTER (parsed IS NOT NULL) AS date_format,
    min(rank::INTEGER) FILTER (parsed IS NOT NULL) AS format_rank,
    arg_min(parsed, rank) FILTER (parsed IS NOT NULL) AS parsed_date,
    count(DISTINCT parsed) > 1 AS is_ambiguous
FROM readings JOIN ranks USING (column_name, place) GROUP BY row_id, column_name"""

DATE_COLUMNS = rf"""
WITH texts AS (
    SELECT row_id, column_name, lower({trim_sql("raw")}) AS text
    FROM (UNPIVOT house_sales ON COLUMNS(* EXCLUDE row_id) INTO NAME column_name VALUE raw)
    WHERE text <> ''),
cut AS (
    SELECT row_id, column_name, regexp_extract(
        if(regexp_matches(text, '^\d+,? \d+,? '), '', text),
        '^(?:(?:mon|tues?|wed(?:nes)?|thu(?:rs)?|fri|sat(?:ur)?|sun)(?:day)?,? )?'
        || '(\w+)(?:[./-]|\.?,? )(\w+)(?:[./-]|\.?,? )(\d+(?:st|nd|rd|th)?)'
        || '(?:(?:t|,? )\d\d?:\d\d(?::\d\d(?:\.\d+)?)?(?: ?[ap]m)?'
        || '(?: ?(?:z|utc|gmt|[+-]\d\d(?::?\d\d)?))?)?$', ['a', 'b', 'c']) AS found
    FROM texts),
listed AS (SELECT *, [found.a, found.b, found.c] AS fields FROM cut),
orders(place, name, y, m, d) AS (VALUES
    (1, 'month_first', 3, 1, 2), (2, 'day_first', 3, 2, 1), (3, 'year_first', 1, 2, 3)),
months AS (
    SELECT unnest(split(lower(strftime(make_date(2000, n, 1), '%B %b %m %-m')), ' ')) AS spelling, n
    FROM range(1, 13) t(n) UNION SELECT 'sept', 9),
readings AS (
    SELECT row_id, column_name, place, name,
        CASE WHEN regexp_full_match(fields[y], '\d\d\d\d') THEN nullif(fields[y], '0000')
            WHEN y = 3 AND regexp_full_match(fields[y], '\d\d')
            THEN if(fields[y] >= '69', '19', '20') || fields[y] END AS full_year,
        nullif(regexp_extract(fields[d], '^(\d\d?)(st|nd|rd|th)?$', 1), '') AS day_no,
        TRY_CAST(full_year || '-' || n || '-' || day_no AS DATE) AS parsed
    FROM listed CROSS JOIN orders LEFT JOIN months ON spelling = fields[m]),
votes AS (
    SELECT column_name, string_agg(name, ',' ORDER BY n DESC, place) AS formats,
        list(n ORDER BY n DESC) AS tallies
    FROM (SELECT column_name, place, name, count(parsed) AS n FROM readings GROUP BY ALL)
    GROUP BY column_name),
counts AS (
    SELECT column_name, count(*) AS n_values, count(*) FILTER (n_days > 0) AS n_dates,
        count(*) FILTER (n_days > 1) AS n_ambiguous
    FROM (SELECT row_id, column_name, count(DISTINCT parsed) AS n_days FROM readings GROUP BY ALL)
    GROUP BY column_name)
SELECT counts.*, n_dates * 100 >= n_values * 90 AS is_date, formats,
    tallies[1] = tallies[2] AND n_ambiguous > 0 AS is_tied
FROM counts JOIN votes USING (column_name)"""

NORMALIZED_CATEGORIES = f"""
WITH cells AS ({render_each(_UNPIVOT_TEMPLATE, _CATEGORICAL_COLUMNS, " UNION ALL ")}),
spelled AS (
    SELECT *, nullif({trim_sql("raw")}, '') AS text,
        if(name = 'zip_code' AND regexp_full_match(text, '[0-9]{{5}}-[0-9]{{4}}'), text[:5], text)
            AS spelling,
        regexp_replace(lower(spelling), '[ \\t\\r\\n]', '', 'g') AS meaning
    FROM cells),
counted AS (SELECT *, count(*) OVER (PARTITION BY name, spelling) AS n FROM spelled),
corrected AS (
    SELECT *, first(spelling) OVER (PARTITION BY name, meaning ORDER BY n DESC, spelling) AS usual
    FROM counted)
SELECT row_id, {render_each("max(usual) FILTER (name = '{0}') AS {0}", _CATEGORICAL_COLUMNS)},
    count(*) FILTER (raw IS DISTINCT FROM usual)::INTEGER AS n_changed
FROM corrected GROUP BY row_id"""
