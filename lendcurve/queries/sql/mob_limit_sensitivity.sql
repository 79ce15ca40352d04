WITH passed AS (
    SELECT *, strftime(origination_date, '%Y-%m') AS cohort,
           date_diff('month', origination_date, payment_date)::INT AS age
    FROM (SELECT *, unnest([6, 12, 18, 24, 36]) AS max_mob FROM rule_flags)
    WHERE age <= max_mob
      AND NOT (fails.sentinel_date OR fails.paid_before_origination OR fails.bad_advance)
), first_rows AS (
    SELECT * FROM passed WHERE asset_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY max_mob, asset_id ORDER BY row_seq) = 1
), advances AS (
    SELECT max_mob, cohort, count(*) AS asset_count,
           sum(total_advance)::DOUBLE AS cohort_total_advance
    FROM first_rows
    GROUP BY ALL
), cash AS (
    SELECT max_mob, cohort, sum(payment_amount)::DOUBLE AS total_collected,
           max(age) AS max_months_on_book
    FROM passed
    WHERE payment_amount > 0
    GROUP BY ALL
)
SELECT *, total_collected / cohort_total_advance AS max_cumulative_moic
FROM advances LEFT JOIN cash USING (max_mob, cohort)
