WITH paid AS (
    SELECT asset_id, payment_date::DATE AS paid_on,
           sum(sum(payment_amount)) OVER (PARTITION BY asset_id ORDER BY paid_on) AS so_far
    FROM positive_payments_of_combined_ledger
    GROUP BY asset_id, paid_on
), goals AS (
    SELECT a.asset_id, a.cohort, a.total_advance, unnest(['breakeven', 'target']) AS milestone,
           unnest([1.0, 1.3]) * a.total_advance::DECIMAL(28, 4) AS goal,
           unnest([months_to_breakeven, months_to_target_1_3x]) IS NULL AS is_news
    FROM asset_meta_of_combined_ledger a LEFT JOIN loan_recovery USING (asset_id)
)
SELECT asset_id, milestone, cohort, total_advance, min(paid_on) AS reached_on,
       min(so_far)::DECIMAL(28, 4) AS collected
FROM goals JOIN paid USING (asset_id)
WHERE is_news AND so_far >= goal
GROUP BY ALL
