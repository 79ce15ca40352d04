SELECT * FROM dedup_exact WHERE total_advance IS NULL OR total_advance <= 0
