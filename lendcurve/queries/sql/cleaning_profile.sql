SELECT (SELECT count(*) FROM installments) AS raw_rows,
       (SELECT count(*) FROM installments) - (SELECT count(*) FROM dedup_exact) AS duplicate_rows,
       (SELECT count(*) FROM excluded_rows) AS excluded_rows,
       count(*) AS cleaned_rows,
       count(DISTINCT cohort) AS cohort_count,
       count(DISTINCT asset_id) AS asset_count
FROM cleaned_installments
