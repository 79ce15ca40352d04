WITH described AS (
    SELECT cohort[:4]::INT AS vintage_year,
           coalesce(nullif(d.territory, ''), 'unknown') AS territory,
           coalesce(nullif(d.channel, ''), 'unknown') AS channel,
           coalesce(nullif(lower(trim(c.device_tier, ' ')), ''), 'unknown') AS device_tier,
           recovery_status, total_advance AS lent, collected AS cash
    FROM loan_recovery
    LEFT JOIN loan_contracts c USING (asset_id)
    LEFT JOIN dealers d USING (dealer_id)
)
SELECT grouping(vintage_year, territory, channel, device_tier)::INT AS rolled_up,
       vintage_year, territory, channel, device_tier, count(*) AS loan_count,
       count(*) FILTER (recovery_status <> 'Below breakeven') AS recovered_loans,
       sum(lent)::DECIMAL(28, 4) AS total_advance, sum(cash)::DECIMAL(28, 4) AS collected,
       sum(cash)::DOUBLE / sum(lent)::DOUBLE AS moic
FROM described
GROUP BY CUBE (vintage_year, territory, channel, device_tier)
HAVING count(*) > 0
