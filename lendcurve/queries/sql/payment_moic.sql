SELECT cohort, months_on_book, payment_moic FROM moic_table
