WITH compared AS (
    SELECT m.cohort, m.months_on_book, m.cumulative_moic, count(peer.cohort)::INT AS peer_count,
           sum(peer.cash_so_far)::DOUBLE / sum(peer.cohort_total_advance)::DOUBLE AS benchmark_moic
    FROM moic_table m
    JOIN cohort_development own ON own.cohort = m.cohort AND own.months_on_book = m.months_on_book
    LEFT JOIN cohort_development peer
        ON peer.months_on_book = m.months_on_book AND peer.age BETWEEN own.age + 1 AND own.age + 6
    GROUP BY ALL
)
SELECT *, cumulative_moic / nullif(benchmark_moic, 0) AS relative_moic,
       coalesce(relative_moic < 0.9, false) AS lagging
FROM compared
