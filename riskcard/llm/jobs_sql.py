"""Reference DuckDB queries for the corpus jobs whose output can be expressed in SQL."""

CONTAMINATION_REPORT = r"""
WITH texts AS (
    SELECT false AS is_item, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, row_number() OVER (), item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT is_item, row_no, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), places AS MATERIALIZED (
    SELECT * EXCLUDE word, list(word) OVER (
        PARTITION BY is_item, row_no ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS ahead
    FROM (SELECT is_item, row_no, id, least(len(words), 13) AS window_size,
                 unnest(words) AS word, unnest(range(len(words))) AS first_word FROM worded)
), windows AS (
    SELECT id AS item_id, window_size AS size, array_to_string(ahead, ' ') AS phrase
    FROM places WHERE is_item AND len(ahead) = window_size
), phrases AS (
    SELECT row_no, size, first_word, array_to_string(ahead[1:size], ' ') AS phrase
    FROM places JOIN (SELECT DISTINCT size FROM windows) ON size <= len(ahead)
    WHERE NOT is_item
), hits AS (
    SELECT row_no, item_id::VARCHAR AS item, unnest(range(first_word, first_word + size)) AS word
    FROM phrases JOIN windows USING (size, phrase)
)
SELECT any_value(id) AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (row_no)
WHERE NOT is_item
GROUP BY row_no
"""
