SELECT * EXCLUDE (copies),
       {'bad_origination_date': origination_date IS NULL,
        'bad_payment_date': payment_date IS NULL,
        'sentinel_date': coalesce(payment_date = TIMESTAMP '1970-01-01', false),
        'paid_before_origination': coalesce(payment_date < origination_date, false),
        'mob_over_limit': coalesce(date_diff('month', origination_date, payment_date) > 24, false),
        'bad_advance': coalesce(total_advance <= 0, true)} AS fails
FROM dedup_exact
