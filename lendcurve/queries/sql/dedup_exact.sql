SELECT min(row_seq) AS row_seq, * EXCLUDE (row_seq), count(*) AS copies
FROM typed_ledger
GROUP BY ALL
