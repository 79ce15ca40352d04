WITH files AS (
    SELECT export_id, sum(max(record_no)) OVER (ORDER BY export_id) - max(record_no) AS start
    FROM export_ingest
    GROUP BY export_id
)
SELECT (start + record_no)::BIGINT AS row_seq, * EXCLUDE (export_id, record_no, start)
FROM export_ingest JOIN files USING (export_id)
