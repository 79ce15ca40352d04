WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text FROM documents
), rules(rule_no, kind, pattern) AS (
    VALUES (1, 'email', '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'),
           (2, 'ip', '[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)'),
           (3, 'card', '[0-9]([\x20-]?[0-9])+'),
           (4, 'phone', '\+[0-9][\x20().0-9-]+[0-9]')
), cut AS (
    SELECT row_no, rule_no, kind, regexp_extract_all(text, pattern) AS found,
           regexp_split_to_array(text, pattern) AS gaps
    FROM texts, rules
), located AS (
    SELECT row_no, rule_no, kind, found[i] AS value,
           reverse(regexp_replace(found[i], '[^0-9]', '', 'g')) AS digits,
           sum(length(gaps[i]) + length(found[i]))
               OVER (PARTITION BY row_no, kind ORDER BY i) AS stop
    FROM cut, unnest(range(1, len(found) + 1)) AS places(i)
), valid AS (
    SELECT row_no, rule_no, kind, stop - length(value) AS start, stop FROM located
    WHERE CASE kind
        WHEN 'ip' THEN list_max([try_cast(p AS DOUBLE) FOR p IN string_split(value, '.')]) <= 255
        WHEN 'phone' THEN length(digits) BETWEEN 9 AND 15
        WHEN 'card' THEN length(digits) BETWEEN 12 AND 19 AND list_sum([
            if(i % 2 = 1, digits[i]::INT, 2 * digits[i]::INT % 10 + digits[i]::INT // 5)
            FOR i IN range(1, length(digits) + 1)]) % 10 = 0
        ELSE true END
)
SELECT doc_id,
       count(*) FILTER (kind = 'email') AS n_email, count(*) FILTER (kind = 'ip') AS n_ip,
       count(*) FILTER (kind = 'card') AS n_card, count(*) FILTER (kind = 'phone') AS n_phone,
       sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, rule_no),
                       '')) AS base_sha256
FROM texts LEFT JOIN valid USING (row_no)
GROUP BY row_no, doc_id
