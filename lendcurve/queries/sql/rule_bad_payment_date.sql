SELECT * FROM dedup_exact WHERE payment_date IS NULL
