SELECT count(*) FILTER (seasoned_12m) AS seasoned_cohorts,
       count(months_to_breakeven) AS cohorts_at_breakeven,
       count(months_to_target_1_3x) AS cohorts_at_target
FROM executive_insights
