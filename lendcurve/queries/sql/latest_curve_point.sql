SELECT cohort, months_on_book AS latest_mob, cumulative_moic AS latest_cumulative_moic,
       payment_moic AS latest_payment_moic
FROM exact_curves
QUALIFY row_number() OVER (PARTITION BY cohort ORDER BY months_on_book DESC) = 1
