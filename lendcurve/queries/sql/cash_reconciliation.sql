WITH placed AS (
    SELECT t.row_seq, t.payment_amount,
           CASE WHEN v.row_seq IS NULL THEN 'duplicate'
                WHEN v.exclusion_reason IS NOT NULL THEN 'excluded'
                WHEN c.payment_amount = 0 THEN 'unpaid'
                WHEN c.cohort NOT IN (SELECT cohort FROM asset_meta) THEN 'cohort without advance'
                WHEN t.asset_id IS NULL THEN 'no loan id'
                WHEN c.cohort <> a.cohort THEN 'other cohort'
                ELSE 'matched' END AS bucket
    FROM typed_ledger t
    LEFT JOIN validated_rows v ON v.row_seq = t.row_seq
    LEFT JOIN cleaned_installments c ON c.row_seq = t.row_seq
    LEFT JOIN asset_meta a ON a.asset_id = t.asset_id
)
SELECT bucket, count(row_seq) AS row_count,
       coalesce(sum(payment_amount), 0)::DECIMAL(28, 4) AS payment_total
FROM unnest(['duplicate', 'excluded', 'unpaid', 'cohort without advance', 'no loan id',
             'other cohort', 'matched']) AS buckets (bucket)
LEFT JOIN placed USING (bucket)
GROUP BY bucket
