WITH cells AS (
    SELECT cohort,
           unnest((SELECT list(DISTINCT months_on_book) FROM moic_table
                   WHERE cumulative_moic IS NOT NULL)) AS months_on_book
    FROM cohort_mob_range
)
SELECT cohort, months_on_book, cumulative_moic,
       cumulative_moic / (SELECT max(cumulative_moic) FROM moic_table) AS intensity
FROM cells LEFT JOIN moic_table USING (cohort, months_on_book)
