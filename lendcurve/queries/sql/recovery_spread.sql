SELECT cohort, cohort_total_advance, total_collected,
       (total_collected - cohort_total_advance)::DECIMAL(28, 4) AS recovery_spread,
       latest_mob, latest_cumulative_moic, latest_payment_moic
FROM summary_with_latest_point
