SELECT g.*, cohort_total_advance
FROM gap_filled_collections g LEFT JOIN cohort_meta USING (cohort)
