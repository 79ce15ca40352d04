SELECT cohort, months_on_book, period_collections, cohort_total_advance,
       period_collections::DOUBLE / cohort_total_advance::DOUBLE AS payment_moic,
       c.cumulative_collections,
       c.cumulative_collections::DOUBLE / cohort_total_advance::DOUBLE AS cumulative_moic,
       cumulative_moic - 1 AS net_moic
FROM cumulative_collections c LEFT JOIN cohort_meta USING (cohort)
