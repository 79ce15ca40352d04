SELECT table_name, row_count FROM report_manifest
