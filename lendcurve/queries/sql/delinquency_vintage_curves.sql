WITH sizes AS (
    SELECT cohort, count(*) AS loan_count, sum(total_advance) AS lent
    FROM asset_meta SEMI JOIN month_end_arrears USING (asset_id)
    GROUP BY cohort
)
SELECT cohort, date_diff('month', origination_date, month_end)::INT AS months_on_book, loan_count,
       count(*) FILTER (days_past_due > 30) AS over_30_loans,
       count(*) FILTER (days_past_due > 90) AS over_90_loans,
       sum(if(days_past_due > 30, total_advance, 0))::DOUBLE / lent::DOUBLE AS over_30_advance_share
FROM month_end_arrears JOIN asset_meta USING (asset_id, cohort) JOIN sizes USING (cohort)
WHERE months_on_book BETWEEN 0 AND 24
GROUP BY cohort, months_on_book, loan_count, lent
