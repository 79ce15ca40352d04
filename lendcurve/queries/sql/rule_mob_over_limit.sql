SELECT * FROM dedup_exact WHERE date_diff('month', origination_date, payment_date) > 24
