SELECT cohort, max_cumulative_moic, coalesce(max_cumulative_moic >= 1, false) AS recovered,
       row_number() OVER (ORDER BY max_cumulative_moic NULLS LAST, cohort)::INT AS rank_no
FROM cohort_summary
