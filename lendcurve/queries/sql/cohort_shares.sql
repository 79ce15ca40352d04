SELECT cohort,
       total_collected::DOUBLE / sum(total_collected) OVER ()::DOUBLE * 100
           AS collection_share_pct,
       cohort_total_advance::DOUBLE / sum(cohort_total_advance) OVER ()::DOUBLE * 100
           AS advance_share_pct
FROM cohort_milestones
