SELECT table_name, row_count, cohort_count FROM report_manifest_of_csv_scan
