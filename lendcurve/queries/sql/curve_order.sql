SELECT row_number() OVER (ORDER BY cohort, months_on_book)::INT AS point_no, * FROM moic_table
