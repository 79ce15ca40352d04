SELECT cohort, months_on_book, cumulative_moic FROM moic_table
