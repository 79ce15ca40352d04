WITH month_ends AS (
    SELECT asset_id, cohort,
           last_day(unnest(generate_series(date_trunc('month', signed_on), DATE '2025-06-30',
                                           INTERVAL 1 MONTH))) AS month_end
    FROM loan_contracts JOIN asset_meta USING (asset_id)
), slots AS (
    SELECT *, settled_on IS NULL OR settled_on > month_end AS is_open,
           is_open AND due_date < month_end AS is_overdue
    FROM month_ends JOIN installment_settlement USING (asset_id)
), positions AS (
    SELECT asset_id, month_end, cohort, bool_or(is_open) AS running,
           (count(*) FILTER (is_overdue))::INT AS overdue_installments,
           coalesce(month_end - min(due_date) FILTER (is_overdue), 0)::INT AS days_past_due
    FROM slots
    GROUP BY asset_id, month_end, cohort
)
SELECT * EXCLUDE (running),
       CASE WHEN NOT running THEN 'settled' WHEN days_past_due = 0 THEN 'current'
            WHEN days_past_due <= 30 THEN '1-30' WHEN days_past_due <= 60 THEN '31-60'
            WHEN days_past_due <= 90 THEN '61-90' ELSE '91+' END AS bucket
FROM positions
QUALIFY lag(running, 1, true) OVER (PARTITION BY asset_id ORDER BY month_end)
