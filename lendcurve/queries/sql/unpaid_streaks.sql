WITH due AS (
    SELECT asset_id, payment_amount, payment_date::DATE AS slot_day,
           row_number() OVER in_order AS place, lead(payment_date::DATE) OVER in_order AS next_day
    FROM cleaned_installments
    WHERE asset_id IS NOT NULL AND payment_date::DATE <= DATE '2025-06-30'
    WINDOW in_order AS (PARTITION BY asset_id ORDER BY payment_date, row_seq)
), unpaid AS (
    SELECT *, place - row_number() OVER (PARTITION BY asset_id ORDER BY place) AS island
    FROM due
    WHERE payment_amount = 0
)
SELECT asset_id, row_number() OVER (PARTITION BY asset_id ORDER BY island)::INT AS streak_no,
       min(slot_day) AS first_date, max(slot_day) AS last_date, count(*) AS unpaid_rows,
       last(next_day ORDER BY place) AS resumed_on
FROM unpaid
GROUP BY asset_id, island
HAVING count(*) >= 3
