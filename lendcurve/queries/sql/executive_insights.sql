SELECT cohort, r.recovery_status, seasoned_12m, m.latest_mob, m.latest_cumulative_moic,
       months_to_breakeven, months_to_target_1_3x, s.collection_share_pct, advance_share_pct,
       max_cumulative_moic, rank_no
FROM cohort_milestones m
JOIN recovery_status r USING (cohort)
JOIN seasoned_flag USING (cohort)
JOIN cohort_shares s USING (cohort)
JOIN insights_ranking USING (cohort)
