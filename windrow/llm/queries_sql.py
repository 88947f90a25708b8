"""DuckDB reference queries for the corpus reports that are fully expressible in SQL, used in tests to verify them."""

_ASCII_LOWER_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

LINE_DEDUP = f"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, {_ASCII_LOWER_TEMPLATE.format("trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13))")} AS key FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (
    SELECT *, keeper IS NOT NULL AND keeper IS DISTINCT FROM doc_id AS dropped FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

_WORDS_EXPR = rf"""regexp_extract_all({_ASCII_LOWER_TEMPLATE.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_DECONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_EXPR} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT DISTINCT item, width, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM items WHERE width > 0)),
doc_words AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs),
ahead AS (
    SELECT row_no, start,
        list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM doc_words),
phrases AS (
    SELECT row_no, start, width, array_to_string(words[1:width], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT width FROM windows)),
hit_words AS (
    SELECT row_no, item, unnest(range(start, start + width)) AS place FROM phrases JOIN windows USING (width, phrase)),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.row_no IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits ON docs.row_no = hits.row_no
"""
