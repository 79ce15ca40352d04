SELECT * EXCLUDE (fails),
       CASE WHEN fails.bad_origination_date THEN 'Unparseable Origination_Date'
            WHEN fails.bad_payment_date THEN 'Unparseable Payment_Date'
            WHEN fails.sentinel_date THEN 'Sentinel / Epoch Payment_Date (1970-01-01)'
            WHEN fails.paid_before_origination THEN 'Payment_Date before Origination_Date'
            WHEN fails.mob_over_limit THEN 'Months on Book > 24 — likely data entry error'
            WHEN fails.bad_advance THEN 'Missing or non-positive Total_Advance'
       END AS exclusion_reason
FROM rule_flags
