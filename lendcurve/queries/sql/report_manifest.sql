SELECT 'cleaned_installments' AS table_name, count(*) AS row_count,
       count(DISTINCT cohort) AS cohort_count, sum(payment_amount)::DOUBLE AS control_total
FROM cleaned_installments
UNION ALL
SELECT 'excluded_rows', count(*), NULL, sum(payment_amount) FROM excluded_rows
UNION ALL
SELECT 'moic_table', count(*), count(DISTINCT cohort), sum(period_collections) FROM moic_table
UNION ALL
SELECT 'cohort_summary', count(*), count(*), sum(cohort_total_advance) FROM cohort_summary
UNION ALL
SELECT 'executive_insights', count(*), count(*), sum(latest_cumulative_moic) FROM executive_insights
UNION ALL
SELECT 'portfolio_summary', count(*), NULL, sum(value) FROM portfolio_summary
UNION ALL
SELECT 'cumulative_moic_matrix', count(*), count(*), sum(list_sum([*COLUMNS('^mob_')]))
FROM cumulative_moic_matrix
UNION ALL
SELECT 'payment_moic_matrix', count(*), count(*), sum(list_sum([*COLUMNS('^mob_')]))
FROM payment_moic_matrix
