WITH past AS (
    SELECT *, age - back AS age_then
    FROM (SELECT *, unnest(range(1, age + 1)) AS back FROM cohort_development)
), factors AS (
    SELECT now.back, now.months_on_book,
           sum(now.cash_so_far)::DOUBLE / nullif(sum(before.cash_so_far), 0)::DOUBLE AS factor
    FROM past now
    JOIN cohort_development before
        ON before.cohort = now.cohort AND before.months_on_book = now.months_on_book - 1
    WHERE now.age_then >= now.months_on_book
    GROUP BY ALL
), compared AS (
    SELECT d.back, d.months_on_book - d.age_then AS ahead,
           d.cohort_total_advance::DOUBLE AS advance, d.cash_so_far::DOUBLE AS actual,
           known.cash_so_far::DOUBLE
               * (SELECT coalesce(product(factor), 1) FROM factors f
                  WHERE f.back = d.back AND f.months_on_book > d.age_then
                    AND f.months_on_book <= d.months_on_book) AS projected
    FROM past d
    JOIN cohort_development known ON known.cohort = d.cohort AND known.months_on_book = d.age_then
    WHERE d.months_on_book > d.age_then AND d.months_on_book <= d.age
)
SELECT strftime(DATE '2025-06-01' - to_months(back::INT), '%Y-%m') AS cutoff_month,
       ahead::INT AS horizon, count(*) AS cohort_count,
       sum(projected) / sum(advance) AS projected_moic, sum(actual) / sum(advance) AS actual_moic,
       sum(abs(projected - actual)) / sum(advance) AS mean_abs_error
FROM compared
GROUP BY back, ahead
