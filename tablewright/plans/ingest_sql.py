"""DuckDB SQL equivalents of the ingest queries that do not require a file decoder."""

EXPORTED_SALES = "SELECT * FROM house_sales"

DEMAND_LINES = r"""
WITH files AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines,
        CASE lines[1] WHEN 'date,store,item,sales' THEN 'train'
            WHEN 'id,date,store,item' THEN 'test' END AS file_kind
    FROM demand_csvs),
numbered AS (
    SELECT file_id, file_kind, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM files WHERE file_kind IS NOT NULL),
cut AS (
    SELECT *, [regexp_replace(f, '(?s)^"(.*)"$', '\1') FOR f IN string_split(line, ',')] AS fields,
        if(file_kind = 'train', [NULL] || fields, fields || [NULL]) AS slots
    FROM numbered WHERE line_no > 1 AND line <> ''),
checked AS (
    SELECT *, [if(regexp_full_match(s, '-?[0-9]{1,18}'), s, NULL)::BIGINT FOR s IN slots] AS ints,
        TRY_CAST(if(regexp_full_match(slots[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND slots[2] NOT LIKE '0000%', slots[2], NULL) AS DATE) AS day,
        CASE WHEN len(fields) <> 4 THEN 'bad_shape'
            WHEN day IS NULL OR ints[3] IS NULL OR ints[4] IS NULL THEN 'bad_value'
            WHEN file_kind = 'test' AND ints[1] IS NULL THEN 'bad_value'
            WHEN ints[5] IS NULL AND slots[5] NOT IN ('', 'NA') THEN 'bad_value'
            ELSE 'ok' END AS status
    FROM cut)
SELECT file_id, line_no, file_kind, status, if(status = 'ok', ints[1], NULL) AS request_id,
    if(status = 'ok', day, NULL) AS sale_date, if(status = 'ok', ints[3], NULL) AS store_id,
    if(status = 'ok', ints[4], NULL) AS item_id, if(status = 'ok', ints[5], NULL) AS units
FROM checked
"""
