WITH flows AS (
    SELECT date_trunc('month', origination_date) AS first_day, total_advance AS lent, 0 AS cash
    FROM asset_meta
    UNION ALL
    SELECT date_trunc('month', payment_date), NULL, payment_amount FROM positive_payments
), calendar AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM flows
), by_month AS (
    SELECT strftime(first_day, '%Y-%m') AS calendar_month, count(lent) AS new_loans,
           coalesce(sum(lent), 0)::DECIMAL(28, 4) AS advanced,
           coalesce(sum(cash), 0)::DECIMAL(28, 4) AS collected
    FROM calendar LEFT JOIN flows USING (first_day)
    GROUP BY ALL
)
SELECT *, sum(collected - advanced) OVER so_far::DECIMAL(28, 4) AS net_position,
       sum(collected) OVER so_far::DOUBLE / nullif(sum(advanced) OVER so_far, 0)::DOUBLE
           AS recovery_rate
FROM by_month
WINDOW so_far AS (ORDER BY calendar_month)
