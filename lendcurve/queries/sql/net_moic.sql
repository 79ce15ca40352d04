SELECT cohort, months_on_book, net_moic FROM moic_table
