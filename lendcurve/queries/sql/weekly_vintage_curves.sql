WITH paid AS (
    SELECT date_trunc('week', origination_date)::DATE AS cohort_week,
           (date_trunc('week', payment_date)::DATE - cohort_week) // 7 AS age, payment_amount
    FROM positive_payments
), grid AS (
    SELECT cohort_week, unnest(generate_series(min(age), max(age))) AS age FROM paid GROUP BY 1
), weeks AS (
    SELECT cohort_week, age::INT AS weeks_on_book,
           coalesce(sum(payment_amount), 0)::DECIMAL(28, 4) AS period_collections
    FROM grid LEFT JOIN paid USING (cohort_week, age)
    GROUP BY ALL
), advances AS (
    SELECT date_trunc('week', origination_date)::DATE AS cohort_week,
           sum(total_advance)::DECIMAL(28, 4) AS cohort_total_advance
    FROM asset_meta
    GROUP BY ALL
)
SELECT *,
       sum(period_collections) OVER so_far::DOUBLE / cohort_total_advance::DOUBLE AS cumulative_moic
FROM weeks LEFT JOIN advances USING (cohort_week)
WINDOW so_far AS (PARTITION BY cohort_week ORDER BY weeks_on_book)
