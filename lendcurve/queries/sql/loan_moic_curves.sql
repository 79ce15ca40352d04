WITH paid AS (
    SELECT asset_id, months_on_book AS age, sum(payment_amount) AS cash
    FROM positive_payments
    GROUP BY ALL
), grid AS (
    SELECT asset_id, unnest(generate_series(min(age), max(age))) AS age FROM paid GROUP BY 1
)
SELECT asset_id, age::INT AS months_on_book, cohort,
       coalesce(cash, 0)::DECIMAL(28, 4) AS period_collections,
       sum(cash) OVER (PARTITION BY asset_id ORDER BY age)::DECIMAL(28, 4)
           AS cumulative_collections,
       cumulative_collections::DOUBLE / total_advance::DOUBLE AS cumulative_moic
FROM grid LEFT JOIN paid USING (asset_id, age) JOIN asset_meta USING (asset_id)
