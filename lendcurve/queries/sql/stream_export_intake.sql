SELECT cohort, months_on_book, count(*) AS installment_rows,
       count(*) FILTER (payment_amount > 0) AS paid_rows,
       sum(payment_amount)::DECIMAL(28, 4) AS period_collections
FROM cleaned_installments_of_csv_scan
GROUP BY ALL
