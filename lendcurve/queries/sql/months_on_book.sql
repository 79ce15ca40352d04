SELECT row_seq, origination_date, payment_date, months_on_book FROM cleaned_installments
