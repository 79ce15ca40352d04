SELECT dealer_id, strftime(signed_on, '%Y-%m') AS signing_month, count(*) AS loan_count,
       count(*) FILTER (settled_on IS NULL OR settled_on > due_date + 30) AS defaulted_loans,
       defaulted_loans / loan_count AS default_rate
FROM installment_settlement JOIN loan_contracts USING (asset_id)
WHERE installment_no = 1 AND due_date + 30 < DATE '2025-06-30'
GROUP BY dealer_id, signing_month
