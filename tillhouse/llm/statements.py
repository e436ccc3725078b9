"""Reference DuckDB SQL over the source tables, for queries whose results can be expressed in SQL."""

BENCHMARK_LEAKS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, NULL, coalesce(CAST(item_id AS VARCHAR), ''), text FROM benchmark
), worded AS (
    SELECT row_no, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_starts AS (
    SELECT item_id, words, least(len(words), 10) AS size, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS start
    FROM worded WHERE item_id IS NOT NULL AND len(words) > 0
), item_windows AS (
    SELECT DISTINCT item_id, size, words[start] AS first_word,
        array_to_string(words[start:start + size - 1], ' ') AS passage
    FROM item_starts
), document_words AS (
    SELECT row_no, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS start
    FROM worded WHERE row_no IS NOT NULL
), document_windows AS (
    SELECT row_no, start, word, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM document_words
), hits AS (
    SELECT row_no, item_id, unnest(range(start, start + size)) AS place
    FROM document_windows JOIN item_windows ON word = first_word AND starts_with(ahead || ' ', passage || ' ')
), per_row AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, per_row.row_no IS NOT NULL AS contaminated
FROM worded LEFT JOIN per_row ON worded.row_no = per_row.row_no
WHERE worded.row_no IS NOT NULL
"""
