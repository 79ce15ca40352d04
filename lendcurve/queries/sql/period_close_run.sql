WITH summaries AS (
    SELECT 1 AS ledger, * FROM cohort_amounts
    UNION ALL SELECT 2, * FROM cohort_amounts_of_corrected_ledger
    UNION ALL SELECT 3, * FROM cohort_amounts_of_combined_ledger_of_corrected_ledger
), sides AS (
    SELECT cohort,
           sum(if(ledger = 1, advance, 0)) AS a1, sum(if(ledger = 1, coalesce(cash, 0), 0)) AS c1,
           sum(if(ledger = 2, advance, 0)) AS a2, sum(if(ledger = 2, coalesce(cash, 0), 0)) AS c2,
           sum(if(ledger = 3, advance, 0)) AS a3, sum(if(ledger = 3, coalesce(cash, 0), 0)) AS c3,
           max(cash::DOUBLE / advance::DOUBLE) FILTER (ledger = 1) AS opening_moic,
           max(cash::DOUBLE / advance::DOUBLE) FILTER (ledger = 3) AS closing_moic
    FROM summaries GROUP BY cohort
), movements AS (
    SELECT cohort, a1 AS opening_advance, a2 - a1 AS corrections_advance, a3 - a2 AS feed_advance,
           a3 AS closing_advance, c1 AS opening_collected, c2 - c1 AS corrections_collected,
           c3 - c2 AS feed_collected, c3 AS closing_collected, opening_moic, closing_moic
    FROM sides
)
SELECT cohort, COLUMNS('_advance$|_collected$')::DECIMAL(28, 4), opening_moic, closing_moic
FROM movements
