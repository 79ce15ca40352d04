SELECT cohort, count(*) AS asset_count, sum(total_advance)::DECIMAL(28, 4) AS cohort_total_advance
FROM asset_meta
GROUP BY cohort
