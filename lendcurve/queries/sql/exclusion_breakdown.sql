SELECT exclusion_reason, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, exclusion_reason)::INT AS rank_no
FROM excluded_rows
GROUP BY exclusion_reason
