SELECT cohort, months_on_book, sum(payment_amount)::DECIMAL(28, 4) AS period_collections
FROM positive_payments
GROUP BY ALL
