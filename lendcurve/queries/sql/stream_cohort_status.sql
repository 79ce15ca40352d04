SELECT cohort, asset_count, cohort_total_advance, total_collected, latest_cumulative_moic,
       recovery_status
FROM cohort_summary_of_combined_ledger JOIN recovery_status_of_combined_ledger USING (cohort)
