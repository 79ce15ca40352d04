SELECT cohort, max_cumulative_moic, max_net_moic
FROM cohort_summary
WHERE max_cumulative_moic IS NOT NULL
ORDER BY max_cumulative_moic DESC, cohort
LIMIT 1
