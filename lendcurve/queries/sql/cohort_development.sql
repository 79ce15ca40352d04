SELECT g.*, date_diff('month', (g.cohort || '-01')::DATE, DATE '2025-06-30') AS age,
       (SELECT coalesce(sum(p.period_collections), 0) FROM period_collections p
        WHERE p.cohort = g.cohort AND p.months_on_book <= g.months_on_book) AS cash_so_far
FROM (SELECT cohort, cohort_total_advance, unnest(range(25))::INT AS months_on_book
      FROM cohort_meta) g
