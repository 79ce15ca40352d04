WITH further_columns AS (
    SELECT export_id, column_name, min(field_no) AS place
    FROM normalize_headers JOIN export_layouts USING (export_id)
    WHERE column_name <> '' AND NOT list_contains(required, names[field_no])
    GROUP BY ALL
), further AS (
    SELECT export_id, record_no, list([column_name, cells[place]] ORDER BY column_name) AS remark
    FROM export_fields JOIN further_columns USING (export_id)
    WHERE cells[place] IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY export_id, record_no) AS row_seq, * EXCLUDE (cells, places)
FROM export_fields LEFT JOIN further USING (export_id, record_no)
