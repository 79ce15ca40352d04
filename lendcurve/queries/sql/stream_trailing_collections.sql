SELECT cohort, payment_date::DATE + days_after::INT AS last_day, count(*) AS payment_count,
       sum(payment_amount)::DECIMAL(28, 4) AS collected, max(payment_amount) AS largest_payment
FROM (SELECT *, unnest(range(7)) AS days_after FROM stream_clean_feed WHERE payment_amount > 0)
GROUP BY ALL
