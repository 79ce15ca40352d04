WITH balances AS (
    SELECT month_end, days_past_due,
           installment_count * installment_amount::DECIMAL(28, 4)
               - (SELECT coalesce(sum(payment_amount), 0) FROM cleaned_installments c
                  WHERE c.asset_id = a.asset_id AND c.payment_date::DATE <= a.month_end) AS balance
    FROM month_end_arrears a JOIN loan_contracts USING (asset_id)
    WHERE bucket <> 'settled'
)
SELECT month_end, count(*) AS open_loans, sum(balance)::DECIMAL(28, 4) AS outstanding,
       sum(if(days_past_due > 30, balance, 0))::DOUBLE / outstanding::DOUBLE AS over_30_share,
       sum(if(days_past_due > 90, balance, 0))::DOUBLE / outstanding::DOUBLE AS over_90_share
FROM balances
GROUP BY month_end
