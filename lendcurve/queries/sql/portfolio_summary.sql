WITH amounts AS (
    SELECT coalesce(sum(c.cash), 0) AS cash, sum(c.advance) AS advance,
           sum(c.cash) FILTER (c.cash >= c.advance) AS recovered,
           sum(c.cash) FILTER (rank_no <= 3) AS best
    FROM cohort_amounts c JOIN insights_ranking USING (cohort)
), quotients AS (
    SELECT unnest(['Portfolio Recovery Rate', 'Recovered Cohort Share', 'Top-3 Cohort Share']) AS metric,
           (unnest([cash, recovered, best]) * 100000000)::HUGEINT AS above,
           nullif((unnest([advance, cash, cash]) * 10000)::HUGEINT, 0) AS below,
           unnest(['x', '% of collections', '% of collections']) AS unit
    FROM amounts
), rounded AS (
    SELECT *, above // below + (2 * (above % below) + above // below % 2 > below)::INT AS units
    FROM quotients
)
SELECT metric, if(unit = 'x', units / 10000, coalesce(units / 100, 0))::DOUBLE AS value, unit
FROM rounded
UNION ALL
SELECT unnest(['Seasoned Cohorts (12M+)', 'Cohorts Above 1.0x', 'Cohorts Above 1.3x']),
       unnest([seasoned_cohorts, cohorts_at_breakeven, cohorts_at_target]), 'cohorts'
FROM cohort_threshold_counts
