SELECT * EXCLUDE (row_seq) FROM cleaned_installments_of_feed_messages
