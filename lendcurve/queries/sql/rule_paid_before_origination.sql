SELECT * FROM dedup_exact WHERE payment_date < origination_date
