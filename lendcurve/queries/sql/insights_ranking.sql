SELECT row_number() OVER best_first::INT AS rank_no, cohort, latest_cumulative_moic,
       collection_share_pct
FROM cohort_milestones JOIN cohort_shares USING (cohort)
WINDOW best_first AS (
    ORDER BY latest_cumulative_moic DESC NULLS LAST, collection_share_pct DESC NULLS LAST, cohort
)
