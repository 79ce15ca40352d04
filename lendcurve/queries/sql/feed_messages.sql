SELECT DISTINCT feed_seq AS row_seq, * EXCLUDE (feed_seq, posted_at) FROM installment_feed
