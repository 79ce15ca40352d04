WITH sold AS (
    SELECT a.*, dealer_id, dense_rank() OVER (ORDER BY dealer_id, cohort) AS group_no
    FROM asset_meta a LEFT JOIN loan_contracts USING (asset_id)
), sizes AS (
    SELECT group_no, dealer_id, cohort, count(*) AS loan_count,
           sum(total_advance)::DECIMAL(28, 4) AS total_advance
    FROM sold
    GROUP BY ALL
), paid AS (
    SELECT group_no, months_on_book AS age, sum(payment_amount) AS cash
    FROM sold JOIN positive_payments USING (asset_id)
    GROUP BY ALL
), grid AS (
    SELECT group_no, unnest(generate_series(min(age), max(age))) AS age FROM paid GROUP BY 1
)
SELECT dealer_id, cohort, age::INT AS months_on_book, loan_count, total_advance,
       coalesce(cash, 0)::DECIMAL(28, 4) AS period_collections,
       sum(cash) OVER so_far::DOUBLE / total_advance::DOUBLE AS cumulative_moic
FROM grid LEFT JOIN paid USING (group_no, age) JOIN sizes USING (group_no)
WINDOW so_far AS (PARTITION BY group_no ORDER BY age)
