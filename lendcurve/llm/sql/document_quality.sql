WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS first FROM texts
), windows AS (
    SELECT row_no, first, string_agg(word, ' ') OVER eight AS phrase FROM placed
    WINDOW eight AS (PARTITION BY row_no ORDER BY first ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeated AS (
    SELECT row_no, first FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), repeats AS (
    SELECT row_no, count(DISTINCT first + step) AS n_repeat_words
    FROM repeated, range(8) AS steps(step) GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM measured
