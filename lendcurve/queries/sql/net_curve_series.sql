SELECT cohort, months_on_book, dense_rank() OVER (ORDER BY cohort)::INT AS series_no,
       net_moic, 0.0::DOUBLE AS breakeven_level
FROM moic_table
