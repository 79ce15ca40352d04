WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY asset_id, total_advance) AS uses
    FROM cleaned_installments
)
SELECT asset_id,
       count(DISTINCT c.origination_date) AS origination_dates,
       count(DISTINCT c.total_advance) AS advances,
       count(DISTINCT c.total_emi) AS emis,
       count(DISTINCT c.cohort) AS cohorts,
       a.total_advance AS used_advance,
       first(c.total_advance ORDER BY uses DESC, c.total_advance) AS commonest_advance,
       sum(if(c.cohort <> a.cohort, payment_amount, 0))::DECIMAL(28, 4) AS stray_collections
FROM counted c JOIN asset_meta a USING (asset_id)
GROUP BY asset_id, a.total_advance
HAVING origination_dates > 1 OR advances > 1 OR emis > 1
