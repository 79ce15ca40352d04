SELECT cohort, unnest(generate_series(first_mob, last_mob))::INT AS months_on_book
FROM cohort_mob_range
