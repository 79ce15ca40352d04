SELECT count(DISTINCT cohort) AS cohort_count, max(months_on_book) AS max_months_on_book,
       max(cumulative_moic) AS max_cumulative_moic,
       first(cohort ORDER BY cumulative_moic DESC, cohort) FILTER (cumulative_moic IS NOT NULL)
           AS max_cumulative_cohort,
       max(net_moic) AS max_net_moic,
       first(cohort ORDER BY net_moic DESC, cohort) FILTER (net_moic IS NOT NULL) AS max_net_cohort,
       min(net_moic) AS min_net_moic
FROM moic_table
