SELECT 'cleaned_installments' AS table_name, row_number() OVER (ORDER BY row_seq)::INT AS row_no,
       row_seq, asset_id, cohort, months_on_book, payment_amount::DOUBLE AS amount,
       NULL::DOUBLE AS cumulative_moic
FROM cleaned_installments
QUALIFY row_no <= 10
UNION ALL
SELECT 'moic_table', row_number() OVER (ORDER BY cohort, months_on_book)::INT AS row_no,
       NULL, NULL, cohort, months_on_book, period_collections, cumulative_moic
FROM moic_table
QUALIFY row_no <= 15
