SELECT row_seq, origination_date, cohort FROM cleaned_installments
