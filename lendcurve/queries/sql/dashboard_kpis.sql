SELECT (SELECT count(DISTINCT cohort) FROM moic_table) AS cohorts_analyzed,
       (SELECT recovery_rate FROM portfolio_recovery_rate) AS recovery_rate,
       (SELECT cohort FROM peak_cohort) AS best_cohort,
       max(max_cumulative_moic) AS best_moic,
       (SELECT cohort FROM top_collected_cohort) AS top_collected_cohort,
       avg(max_cumulative_moic) AS avg_max_moic,
       max(max_months_on_book) AS peak_months_on_book
FROM cohort_summary
