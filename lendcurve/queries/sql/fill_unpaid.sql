SELECT * REPLACE (coalesce(payment_amount, 0) AS payment_amount) FROM accepted_rows
