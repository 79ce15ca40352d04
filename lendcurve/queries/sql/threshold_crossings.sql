SELECT cohort,
       min(months_on_book) FILTER (cumulative_collections >= cohort_total_advance)
           AS months_to_breakeven,
       min(months_on_book) FILTER (cumulative_collections >= 1.3 * cohort_total_advance)
           AS months_to_target_1_3x
FROM exact_curves
GROUP BY cohort
