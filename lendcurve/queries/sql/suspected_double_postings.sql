SELECT row_seq, lag(row_seq) OVER alike AS earlier_row_seq, asset_id, payment_date, payment_amount,
       date_diff('second', lag(payment_date) OVER alike, payment_date) AS gap_seconds
FROM positive_payments
WHERE asset_id IS NOT NULL
WINDOW alike AS (PARTITION BY asset_id, payment_amount ORDER BY payment_date, row_seq)
QUALIFY gap_seconds <= 86400
