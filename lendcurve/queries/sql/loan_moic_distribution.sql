SELECT cohort, count(*) AS loan_count, count(*) FILTER (payment_count = 0) AS never_paid_loans,
       quantile_cont(moic, 0.1) AS p10_moic, quantile_cont(moic, 0.25) AS p25_moic,
       quantile_cont(moic, 0.5) AS median_moic, quantile_cont(moic, 0.75) AS p75_moic,
       quantile_cont(moic, 0.9) AS p90_moic, avg(moic) AS mean_moic
FROM loan_recovery
GROUP BY cohort
