SELECT * REPLACE (cohort_total_advance::DOUBLE AS cohort_total_advance,
                  total_collected::DOUBLE AS total_collected)
FROM cohort_meta LEFT JOIN cohort_kpis USING (cohort)
