SELECT later.month_end, earlier.bucket AS from_bucket, later.bucket AS to_bucket,
       count(*) AS loan_count,
       count(*) / sum(count(*)) OVER (PARTITION BY later.month_end, earlier.bucket) AS roll_rate
FROM month_end_arrears earlier
JOIN month_end_arrears later
    ON later.asset_id = earlier.asset_id AND later.month_end = last_day(earlier.month_end + 1)
GROUP BY later.month_end, earlier.bucket, later.bucket
