WITH followed AS (
    SELECT cohort[:4]::INT AS vintage_year,
           least(date_diff('month', (cohort || '-01')::DATE, DATE '2025-06-30'), 24) AS age,
           coalesce(months_to_breakeven <= age, false) AS recovered,
           if(recovered, months_to_breakeven, age) AS exit_month
    FROM loan_recovery
    WHERE cohort <= '2025-06'
), life_table AS (
    SELECT vintage_year, months_on_book, count(*) AS at_risk,
           count(*) FILTER (months_on_book = exit_month AND recovered) AS broke_even,
           count(*) FILTER (months_on_book = exit_month AND NOT recovered) AS censored
    FROM (SELECT *, unnest(generate_series(0, exit_month))::INT AS months_on_book FROM followed)
    GROUP BY ALL
)
SELECT *, 1 - product(1 - broke_even / at_risk) OVER so_far AS breakeven_share
FROM life_table
WINDOW so_far AS (PARTITION BY vintage_year ORDER BY months_on_book)
