WITH texts AS (
    SELECT row_number() OVER () AS row_no, * FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    )
), split AS MATERIALIZED (
    SELECT row_no, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), wanted AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM split WHERE item_id IS NOT NULL AND len(words) > 0
), placed AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS first
    FROM split WHERE item_id IS NULL
), ahead AS (
    SELECT row_no, first, list(word) OVER (
        PARTITION BY row_no ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), offered AS (
    SELECT row_no, first, array_to_string(words[:width], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT width FROM wanted) ON width <= len(words)
), hit_words AS (
    SELECT row_no, item_id, unnest(range(first, first + width)) AS word_no
    FROM offered JOIN wanted USING (phrase)
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.row_no IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON hits.row_no = split.row_no
WHERE item_id IS NULL
