SELECT cohort, total_collected
FROM cohort_milestones
WHERE total_collected IS NOT NULL
ORDER BY total_collected DESC, cohort
LIMIT 1
