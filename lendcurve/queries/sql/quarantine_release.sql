SELECT q.row_seq, q.exclusion_reason AS old_reason,
       CASE WHEN r.row_seq IS NULL THEN 'deleted' WHEN v.row_seq IS NULL THEN 'duplicate'
            WHEN c.row_seq IS NULL THEN 'still excluded' ELSE 'released' END AS outcome,
       v.exclusion_reason AS new_reason, c.cohort, c.months_on_book, c.payment_amount
FROM excluded_rows q
LEFT JOIN corrected_ledger r ON r.row_seq = q.row_seq
LEFT JOIN validated_rows_of_corrected_ledger v ON v.row_seq = q.row_seq
LEFT JOIN cleaned_installments_of_corrected_ledger c ON c.row_seq = q.row_seq
