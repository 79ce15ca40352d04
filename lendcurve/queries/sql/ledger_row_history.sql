WITH entries AS (
    SELECT * EXCLUDE (change_type, corrected_at), change_type = 'delete' AS is_deleted,
           corrected_at AS valid_from,
           row_number() OVER (PARTITION BY row_seq ORDER BY corrected_at, correction_id)::INT
               AS version_no
    FROM (SELECT DISTINCT * FROM ledger_corrections WHERE change_type IN ('upsert', 'delete'))
), versions AS (
    SELECT *, 0 AS version_no, false AS is_deleted
    FROM installments SEMI JOIN entries USING (row_seq)
    UNION ALL BY NAME
    SELECT * FROM entries WHERE NOT is_deleted
    UNION ALL BY NAME
    SELECT row_seq, version_no, correction_id, valid_from, is_deleted FROM entries WHERE is_deleted
)
SELECT row_seq, version_no, correction_id, valid_from,
       lead(valid_from) OVER (PARTITION BY row_seq ORDER BY version_no) AS valid_to, is_deleted,
       asset_id, origination_date, total_advance, total_emi, payment_date, payment_amount, remark
FROM versions
