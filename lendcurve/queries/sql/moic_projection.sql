WITH factors AS (
    SELECT now.months_on_book,
           sum(now.cash_so_far)::DOUBLE / nullif(sum(before.cash_so_far), 0)::DOUBLE AS factor
    FROM cohort_development now
    JOIN cohort_development before
        ON before.cohort = now.cohort AND before.months_on_book = now.months_on_book - 1
    WHERE now.age >= now.months_on_book
    GROUP BY ALL
)
SELECT d.cohort, d.months_on_book,
       known.cash_so_far::DOUBLE / d.cohort_total_advance::DOUBLE
           * (SELECT coalesce(product(factor), 1) FROM factors f
              WHERE f.months_on_book > d.age AND f.months_on_book <= d.months_on_book)
           AS cumulative_moic,
       d.months_on_book > d.age AS projected
FROM cohort_development d
JOIN cohort_development known
    ON known.cohort = d.cohort AND known.months_on_book = least(d.months_on_book, d.age)
