WITH history AS (
    SELECT r.cohort[:4]::INT AS vintage_year, least(row_number() OVER borrowed, 4)::INT AS loan_no,
           lag(recovery_status, 1, 'none') OVER borrowed AS previous_status,
           r.total_advance AS lent, collected AS cash
    FROM loan_recovery r JOIN asset_meta USING (asset_id) JOIN loan_contracts USING (asset_id)
    WHERE borrower_id IS NOT NULL
    WINDOW borrowed AS (PARTITION BY borrower_id ORDER BY origination_date, asset_id)
)
SELECT vintage_year, loan_no, previous_status, count(*) AS loan_count,
       sum(lent)::DECIMAL(28, 4) AS total_advance, sum(cash)::DECIMAL(28, 4) AS collected,
       sum(cash)::DOUBLE / sum(lent)::DOUBLE AS moic
FROM history
GROUP BY ALL
