SELECT * FROM summary_with_latest_point LEFT JOIN threshold_crossings USING (cohort)
