SELECT asset_id, row_seq AS first_row_seq, origination_date, cohort, total_advance
FROM cleaned_installments
WHERE asset_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY row_seq) = 1
