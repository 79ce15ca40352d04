SELECT *, sum(period_collections) OVER so_far::DECIMAL(28, 4) AS cumulative_collections
FROM gap_filled_collections
WINDOW so_far AS (PARTITION BY cohort ORDER BY months_on_book)
