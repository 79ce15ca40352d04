WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS loan_count,
           row_number() OVER (PARTITION BY cohort ORDER BY collected DESC, asset_id) AS place
    FROM loan_recovery
)
SELECT cohort, loan_count, min(asset_id) FILTER (place = 1) AS top_asset_id,
       max(collected)::DOUBLE / nullif(sum(collected), 0)::DOUBLE AS top_loan_share,
       (sum(collected) FILTER (place <= ceil(loan_count / 10)))::DOUBLE
           / nullif(sum(collected), 0)::DOUBLE AS top_tenth_share,
       (sum(collected) FILTER (place > 1))::DOUBLE
           / (sum(total_advance) FILTER (place > 1))::DOUBLE AS moic_without_top
FROM placed
GROUP BY cohort, loan_count
