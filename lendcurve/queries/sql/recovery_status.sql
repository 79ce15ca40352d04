SELECT cohort, latest_cumulative_moic,
       CASE WHEN months_to_target_1_3x IS NOT NULL THEN 'Beyond target'
            WHEN months_to_breakeven IS NOT NULL THEN 'Recovered'
            ELSE 'Below breakeven' END AS recovery_status
FROM cohort_milestones
