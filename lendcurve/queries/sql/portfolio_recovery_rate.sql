SELECT coalesce(sum(total_collected), 0)::DOUBLE / sum(cohort_total_advance)::DOUBLE
           AS recovery_rate
FROM cohort_milestones
