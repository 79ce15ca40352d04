WITH paid AS (
    SELECT asset_id, payment_date, payment_amount, months_on_book,
           sum(payment_amount) OVER (PARTITION BY asset_id ORDER BY months_on_book) AS so_far
    FROM positive_payments
)
SELECT asset_id, cohort, total_advance, count(payment_amount) AS payment_count,
       coalesce(sum(payment_amount), 0)::DECIMAL(28, 4) AS collected,
       max(payment_date) AS last_payment_date,
       collected::DOUBLE / total_advance::DOUBLE AS moic,
       min(months_on_book) FILTER (so_far >= total_advance) AS months_to_breakeven,
       min(months_on_book) FILTER (so_far >= 1.3 * total_advance::DECIMAL(28, 4))
           AS months_to_target_1_3x,
       CASE WHEN months_to_target_1_3x IS NOT NULL THEN 'Beyond target'
            WHEN months_to_breakeven IS NOT NULL THEN 'Recovered'
            ELSE 'Below breakeven' END AS recovery_status
FROM asset_meta LEFT JOIN paid USING (asset_id)
GROUP BY asset_id, cohort, total_advance
