SELECT cohort, months_on_book,
       CASE WHEN o.cohort IS NULL THEN 'added' WHEN n.cohort IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       o.period_collections::DOUBLE AS old_period_collections,
       n.period_collections::DOUBLE AS new_period_collections,
       o.cohort_total_advance::DOUBLE AS old_cohort_total_advance,
       n.cohort_total_advance::DOUBLE AS new_cohort_total_advance,
       o.cumulative_moic AS old_cumulative_moic, n.cumulative_moic AS new_cumulative_moic
FROM exact_curves o FULL JOIN exact_curves_of_corrected_ledger n USING (cohort, months_on_book)
WHERE o.period_collections IS DISTINCT FROM n.period_collections
   OR o.cumulative_collections IS DISTINCT FROM n.cumulative_collections
   OR o.cohort_total_advance IS DISTINCT FROM n.cohort_total_advance
