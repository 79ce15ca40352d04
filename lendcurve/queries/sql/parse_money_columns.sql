SELECT row_seq, total_advance, total_emi, payment_amount FROM typed_ledger
