SELECT cohort, sum(period_collections)::DECIMAL(28, 4) AS total_collected,
       max(months_on_book) AS max_months_on_book, max(cumulative_moic) AS max_cumulative_moic,
       max(net_moic) AS max_net_moic, avg(payment_moic) AS avg_payment_moic
FROM exact_curves
GROUP BY cohort
