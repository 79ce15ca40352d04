WITH defaults AS (
    SELECT asset_id, date_trunc('month', min(month_end)) AS first_month
    FROM month_end_arrears WHERE bucket = '91+' GROUP BY asset_id
), months AS (
    SELECT *, unnest(range(date_diff('month', first_month, DATE '2025-06-30') + 1))::INT AS since
    FROM defaults
), balances AS (
    SELECT first_month, since, greatest(
        installment_amount::DECIMAL(28, 4) * installment_count - coalesce(sum(payment_amount), 0), 0
    ) AS balance
    FROM months m JOIN loan_contracts USING (asset_id)
    LEFT JOIN cleaned_installments c ON c.asset_id = m.asset_id
        AND payment_date::DATE <= last_day(first_month + to_months(since))
    GROUP BY m.asset_id, first_month, since, installment_amount, installment_count
), totals AS (
    SELECT first_month, since, count(*) AS loans, sum(balance) AS owed,
           count(*) FILTER (balance = 0) AS settled
    FROM balances GROUP BY ALL
)
SELECT strftime(first_month, '%Y-%m') AS default_month, later.since AS months_since_default,
       later.loans AS defaulted_loans, opening.owed::DECIMAL(28, 4) AS exposure,
       (opening.owed - later.owed)::DECIMAL(28, 4) AS recovered, later.settled AS settled_loans,
       recovered::DOUBLE / exposure::DOUBLE AS recovery_rate
FROM totals later JOIN totals opening USING (first_month)
WHERE opening.since = 0
