WITH fields AS (
    SELECT unnest(['origination_date', 'payment_date',
                   'total_advance', 'total_emi', 'payment_amount']) AS field_name,
           unnest([r.origination_date, r.payment_date,
                   r.total_advance, r.total_emi, r.payment_amount]) AS spelling,
           unnest([t.origination_date, t.payment_date, NULL, NULL, NULL]) AS moment,
           unnest([NULL, NULL, t.total_advance, t.total_emi, t.payment_amount]) AS amount
    FROM installments r JOIN typed_ledger t USING (row_seq)
), spellings AS (
    SELECT field_name, spelling, count(*) AS uses,
           CASE WHEN spelling IS NULL OR spelling = '' THEN 'missing'
                WHEN moment IS NULL AND amount IS NULL THEN 'unreadable'
                WHEN amount = 0 THEN 'zero'
                WHEN amount > 0 AND regexp_matches(spelling, '[-–—−]') THEN 'dash dropped'
                ELSE 'parsed' END AS outcome
    FROM fields
    GROUP BY ALL
)
SELECT field_name, outcome, sum(uses)::BIGINT AS row_count, count(spelling) AS distinct_texts,
       first(spelling ORDER BY uses DESC, spelling) FILTER (spelling IS NOT NULL) AS commonest_text
FROM spellings
GROUP BY ALL
