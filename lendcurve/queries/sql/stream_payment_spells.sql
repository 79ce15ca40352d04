WITH paid AS (
    SELECT asset_id, payment_date::DATE AS paid_on, payment_amount,
           paid_on - lag(paid_on) OVER (PARTITION BY asset_id ORDER BY paid_on) AS pause
    FROM stream_clean_feed
    WHERE asset_id IS NOT NULL AND payment_amount > 0
), numbered AS (
    SELECT *, count(*) FILTER (pause > 35) OVER (PARTITION BY asset_id ORDER BY paid_on) AS spell
    FROM paid
)
SELECT asset_id, min(paid_on) AS first_day, max(paid_on) AS last_day, count(*) AS payment_count,
       sum(payment_amount)::DECIMAL(28, 4) AS collected
FROM numbered
GROUP BY asset_id, spell
