SELECT cohort,
       row_number() OVER (PARTITION BY cohort ORDER BY shortfall DESC, asset_id)::INT AS rank_no,
       asset_id, shortfall,
       shortfall::DOUBLE / sum(shortfall) OVER (PARTITION BY cohort)::DOUBLE AS shortfall_share,
       last_payment_date
FROM (SELECT *, (total_advance - collected)::DECIMAL(28, 4) AS shortfall FROM loan_recovery)
WHERE shortfall > 0
QUALIFY rank_no <= 20
