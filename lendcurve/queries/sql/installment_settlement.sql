WITH schedule AS (
    SELECT asset_id, signed_on, interval_days, installment_amount::DECIMAL(28, 4) AS amount,
           unnest(generate_series(1, installment_count))::INT AS installment_no
    FROM loan_contracts SEMI JOIN asset_meta USING (asset_id)
    WHERE signed_on IS NOT NULL AND installment_amount > 0
      AND installment_count BETWEEN 1 AND 1000 AND interval_days BETWEEN 1 AND 1000
), paid AS (
    SELECT asset_id, payment_date::DATE AS paid_on,
           sum(sum(payment_amount)) OVER (PARTITION BY asset_id ORDER BY paid_on) AS so_far
    FROM cleaned_installments
    WHERE paid_on <= DATE '2025-06-30'
    GROUP BY asset_id, paid_on
), covered AS (
    SELECT asset_id, installment_no, amount, signed_on + installment_no * interval_days AS due_date,
           coalesce(max(so_far), 0) AS cash,
           min(paid_on) FILTER (so_far >= installment_no * amount) AS settled_on
    FROM schedule LEFT JOIN paid USING (asset_id)
    GROUP BY ALL
)
SELECT asset_id, installment_no, due_date,
       least(greatest(cash - (installment_no - 1) * amount, 0), amount)::DECIMAL(18, 4)
           AS paid_amount,
       settled_on, greatest(coalesce(settled_on, DATE '2025-06-30') - due_date, 0)::INT AS days_late
FROM covered
