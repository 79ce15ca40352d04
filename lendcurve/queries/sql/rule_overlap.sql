SELECT fails.*, count(*) AS row_count, count(DISTINCT asset_id) AS loan_count,
       sum(coalesce(payment_amount, 0))::DECIMAL(28, 4) AS payment_total
FROM rule_flags
GROUP BY ALL
