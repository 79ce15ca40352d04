WITH judged AS (
    SELECT posted_day, exclusion_reason AS reason, fails,
           posted_day - v.payment_date::DATE AS delay,
           count(*) OVER (PARTITION BY posted_day, exclusion_reason) AS alike
    FROM (SELECT DISTINCT feed_seq AS row_seq, posted_at::DATE AS posted_day FROM installment_feed)
    JOIN validated_rows_of_numbered_messages v USING (row_seq)
    JOIN rule_flags_of_numbered_messages USING (row_seq)
)
SELECT posted_day, count(*) AS message_count, count(reason) AS invalid_count,
       first(reason ORDER BY alike DESC, fails DESC) FILTER (reason IS NOT NULL) AS top_reason,
       count(*) FILTER (reason IS NULL AND delay > 7) AS late_count,
       10 * invalid_count > message_count AS alert
FROM judged
GROUP BY posted_day
