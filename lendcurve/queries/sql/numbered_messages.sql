-- The remark is made unique, so that equal rows under different numbers are not taken for copies.
SELECT * REPLACE (row_seq::VARCHAR AS remark) FROM feed_messages
