SELECT cohort, latest_mob, coalesce(latest_mob >= 12, false) AS seasoned_12m FROM cohort_milestones
