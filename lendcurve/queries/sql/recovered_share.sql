SELECT coalesce(sum(collection_share_pct), 0) AS recovered_share_pct
FROM executive_insights
WHERE months_to_breakeven IS NOT NULL
