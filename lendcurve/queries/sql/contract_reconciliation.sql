WITH ledger_loans AS (
    SELECT asset_id, count(*) AS row_count FROM installments WHERE asset_id IS NOT NULL GROUP BY 1
), considered AS (
    SELECT asset_id FROM ledger_loans
    UNION
    SELECT asset_id FROM loan_contracts WHERE signed_on IS NULL OR signed_on <= DATE '2025-06-30'
)
SELECT i.asset_id,
       CASE WHEN c.asset_id IS NULL THEN 'no contract'
            WHEN l.asset_id IS NULL THEN 'not in ledger'
            WHEN a.asset_id IS NULL THEN 'all rows excluded'
            WHEN a.total_advance IS DISTINCT FROM c.advance_amount THEN 'advance differs'
            WHEN a.cohort IS DISTINCT FROM strftime(signed_on, '%Y-%m') THEN 'cohort differs'
       END AS finding,
       a.total_advance AS ledger_advance, c.advance_amount::DECIMAL(18, 4) AS contract_advance,
       a.cohort AS ledger_cohort, strftime(signed_on, '%Y-%m') AS contract_cohort,
       coalesce(l.row_count, 0) AS ledger_rows
FROM considered i
LEFT JOIN loan_contracts c ON c.asset_id = i.asset_id
LEFT JOIN ledger_loans l ON l.asset_id = i.asset_id
LEFT JOIN asset_meta a ON a.asset_id = i.asset_id
WHERE finding IS NOT NULL
