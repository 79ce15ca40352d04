WITH winners AS (
    SELECT * FROM ledger_corrections
    WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY row_seq ORDER BY corrected_at DESC, correction_id DESC
    ) = 1
)
SELECT * FROM installments ANTI JOIN winners USING (row_seq)
UNION ALL BY NAME
SELECT * EXCLUDE (change_type, corrected_at) FROM winners WHERE change_type = 'upsert'
