SELECT * FROM dedup_exact WHERE origination_date IS NULL
