SELECT cohort, cohort_total_advance AS advance, sum(p.period_collections) AS cash
FROM cohort_meta LEFT JOIN period_collections p USING (cohort)
GROUP BY ALL
