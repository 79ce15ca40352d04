SELECT row_number() OVER (ORDER BY part, row_seq) AS row_seq, * EXCLUDE (part, row_seq)
FROM (SELECT 1 AS part, * FROM installments UNION ALL SELECT 2, * FROM feed_messages)
