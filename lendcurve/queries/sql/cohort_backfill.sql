WITH sides AS (
    SELECT 'before' AS side, * FROM cleaned_installments
    UNION ALL
    SELECT 'after', * FROM cleaned_installments_of_corrected_ledger
    UNION ALL
    SELECT 'removed', *
    FROM (FROM cleaned_installments EXCEPT FROM cleaned_installments_of_corrected_ledger)
    UNION ALL
    SELECT 'added', *
    FROM (FROM cleaned_installments_of_corrected_ledger EXCEPT FROM cleaned_installments)
)
SELECT cohort,
       count(*) FILTER (side = 'before') AS rows_before,
       count(*) FILTER (side = 'after') AS rows_after,
       count(*) FILTER (side = 'removed') AS rows_removed,
       count(*) FILTER (side = 'added') AS rows_added,
       sum(if(side = 'after', payment_amount, 0))::DECIMAL(28, 4) AS collected_after,
       rows_removed + rows_added > 0 AS rewritten
FROM sides
GROUP BY cohort
