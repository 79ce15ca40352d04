SELECT table_name, row_count, coalesce(control_total, 0) AS control_total FROM report_manifest
