SELECT row_seq, origination_date, payment_date FROM typed_ledger
