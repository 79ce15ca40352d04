SELECT *,
       date_diff('month', origination_date, payment_date)::INT AS months_on_book,
       strftime(origination_date, '%Y-%m') AS cohort
FROM fill_unpaid
