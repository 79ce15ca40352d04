SELECT export_id, record_no, c.asset_id, c.origination_date, c.total_advance, c.total_emi,
       c.payment_date, c.payment_amount,
       array_to_string([field[1] || '=' || field[2] FOR field IN c.remark], '|') AS further_fields,
       months_on_book, cohort
FROM cleaned_installments_of_named_exports c JOIN named_exports USING (row_seq)
