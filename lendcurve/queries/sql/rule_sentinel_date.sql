SELECT * FROM dedup_exact WHERE payment_date = TIMESTAMP '1970-01-01'
