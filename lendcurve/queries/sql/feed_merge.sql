SELECT origin, row_seq AS first_seq, * EXCLUDE (origin, row_seq)
FROM (SELECT 'ledger' AS origin, * FROM typed_ledger
      UNION ALL
      SELECT 'feed', * FROM typed_ledger_of_feed_messages)
QUALIFY row_number() OVER (
    PARTITION BY asset_id, origination_date, total_advance, total_emi, payment_date, payment_amount,
                 remark
    ORDER BY origin = 'feed', row_seq
) = 1
