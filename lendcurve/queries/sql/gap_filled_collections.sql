SELECT cohort, months_on_book, coalesce(p.period_collections, 0) AS period_collections
FROM mob_grid LEFT JOIN period_collections p USING (cohort, months_on_book)
