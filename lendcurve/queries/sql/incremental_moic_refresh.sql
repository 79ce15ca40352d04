SELECT * FROM moic_table_of_combined_ledger
