SELECT * REPLACE (period_collections::DOUBLE AS period_collections,
                  cohort_total_advance::DOUBLE AS cohort_total_advance,
                  cumulative_collections::DOUBLE AS cumulative_collections)
FROM exact_curves
