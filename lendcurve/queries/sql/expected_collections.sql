SELECT strftime((now.cohort || '-01')::DATE + to_months(now.months_on_book), '%Y-%m')
           AS calendar_month,
       count(*) AS cohort_count,
       sum((now.cumulative_moic - before.cumulative_moic) * cohort_total_advance) AS expected_cash
FROM moic_projection now
JOIN moic_projection before
    ON before.cohort = now.cohort AND before.months_on_book = now.months_on_book - 1
JOIN cohort_meta m ON m.cohort = now.cohort
WHERE now.projected
GROUP BY calendar_month
