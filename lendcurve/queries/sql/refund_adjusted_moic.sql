WITH signs AS (
    SELECT row_seq,
           if(regexp_matches(COLUMNS('^total_|_amount$'), '^[\t-\r\x{85}\pZ]*[-–—−]'), -1, 1)
    FROM installments
), signed AS (
    SELECT min(row_seq) AS position, asset_id, origination_date, payment_date, remark,
           t.total_advance * s.total_advance AS advance, t.total_emi * s.total_emi AS owed,
           t.payment_amount * s.payment_amount AS amount
    FROM typed_ledger t JOIN signs s USING (row_seq)
    GROUP BY ALL
), passed AS (
    SELECT *, strftime(origination_date, '%Y-%m') AS cohort,
           date_diff('month', origination_date, payment_date)::INT AS months_on_book
    FROM signed
    WHERE payment_date <> TIMESTAMP '1970-01-01' AND payment_date >= origination_date
      AND months_on_book <= 24 AND advance > 0
), first_rows AS (
    SELECT * FROM passed WHERE asset_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY position) = 1
), grid AS (
    SELECT cohort,
           unnest(generate_series(min(months_on_book), max(months_on_book)))::INT AS months_on_book
    FROM passed WHERE amount <> 0 GROUP BY cohort
), flows AS (
    SELECT cohort, months_on_book,
           sum(if(amount > 0, amount, 0))::DECIMAL(28, 4) AS gross_collections,
           sum(if(amount < 0, -amount, 0))::DECIMAL(28, 4) AS refunds
    FROM grid LEFT JOIN passed USING (cohort, months_on_book)
    GROUP BY ALL
)
SELECT f.*,
       sum(gross_collections - refunds) OVER so_far::DECIMAL(28, 4) AS cumulative_net_collections,
       cumulative_net_collections::DOUBLE / lent::DOUBLE AS cumulative_moic
FROM flows f
LEFT JOIN (SELECT cohort, sum(advance) AS lent FROM first_rows GROUP BY cohort) USING (cohort)
WINDOW so_far AS (PARTITION BY cohort ORDER BY months_on_book)
