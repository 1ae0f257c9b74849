"""DuckDB reference queries over the ``documents`` view, for columns with an exact definition."""

TEXT_COUNTS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place, word, lead(word) OVER w AS second, lead(word, 2) OVER w AS third
    FROM numbered WINDOW w AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, word, second, third) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY 1
), counted AS (
    SELECT *, list_filter(string_split(text, chr(10)),
                          lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts LEFT JOIN covered USING (row_no)
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(n, 0) > 50 * len(words) AS base_failed
FROM counted
"""

RIGHTS_PHRASE_POSITIONS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), places AS (
    SELECT row_no, place, CASE
        WHEN word = 'cc' AND lead(word) OVER w = 'by' THEN 'cc-by'
        WHEN concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w)
             = 'general public license' THEN 'gpl'
        WHEN concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w)
             = 'all rights reserved' THEN 'reserved' END AS label
    FROM numbered WINDOW w AS (PARTITION BY row_no ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (row_no) GROUP BY row_no, doc_id, len(words)
"""
