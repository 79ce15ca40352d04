WITH debts AS (
    SELECT asset_id, arg_min(total_emi, row_seq) AS owed
    FROM cleaned_installments
    WHERE total_emi > 0
    GROUP BY asset_id
)
SELECT cohort, count(owed) AS priced_loans, count(*) - count(owed) AS unpriced_loans,
       coalesce(sum(owed), 0)::DECIMAL(28, 4) AS total_owed,
       sum(greatest(owed - collected, 0))::DECIMAL(28, 4) AS outstanding,
       count(*) FILTER (collected >= owed) AS paid_off_loans,
       sum(owed)::DOUBLE / (sum(total_advance) FILTER (owed > 0))::DOUBLE AS contract_moic,
       (sum(collected) FILTER (owed > 0))::DOUBLE / sum(owed)::DOUBLE AS collection_rate
FROM loan_recovery LEFT JOIN debts USING (asset_id)
GROUP BY cohort
