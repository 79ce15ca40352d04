SELECT months_on_book, count(*) AS cohort_count,
       sum(cash_so_far)::DOUBLE / sum(cohort_total_advance)::DOUBLE AS pooled_moic,
       min(moic) AS lowest_moic, median(moic) AS median_moic, max(moic) AS highest_moic
FROM (SELECT *, cash_so_far::DOUBLE / cohort_total_advance::DOUBLE AS moic FROM cohort_development)
WHERE months_on_book <= age
GROUP BY months_on_book
