SELECT cohort, months_on_book, dense_rank() OVER (ORDER BY cohort)::INT AS series_no,
       cumulative_moic, 1.0::DOUBLE AS breakeven_level, 1.3::DOUBLE AS target_level
FROM moic_table
