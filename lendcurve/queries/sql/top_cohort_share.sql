SELECT coalesce(sum(collection_share_pct), 0) AS top_share_pct
FROM executive_insights
WHERE rank_no <= 3
