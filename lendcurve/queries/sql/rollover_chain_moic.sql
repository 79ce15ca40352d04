WITH RECURSIVE descent AS (
    SELECT asset_id, asset_id AS root_asset_id, 0 AS depth
    FROM loan_contracts c ANTI JOIN loan_contracts earlier ON earlier.asset_id = c.prior_asset_id
    UNION ALL
    SELECT c.asset_id, root_asset_id, depth + 1
    FROM descent d JOIN loan_contracts c ON c.prior_asset_id = d.asset_id
), chains AS (
    SELECT root_asset_id, count(*) AS chain_loans,
           sum(collected)::DOUBLE / sum(total_advance)::DOUBLE AS chain_moic
    FROM descent LEFT JOIN loan_recovery USING (asset_id)
    GROUP BY root_asset_id
)
SELECT asset_id, root_asset_id, depth, chain_loans, chain_moic
FROM loan_contracts LEFT JOIN descent USING (asset_id) LEFT JOIN chains USING (root_asset_id)
