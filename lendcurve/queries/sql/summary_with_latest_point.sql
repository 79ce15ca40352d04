SELECT *
FROM cohort_meta LEFT JOIN cohort_kpis USING (cohort) LEFT JOIN latest_curve_point USING (cohort)
