SELECT cohort, min(months_on_book) AS first_mob, max(months_on_book) AS last_mob
FROM period_collections
GROUP BY cohort
