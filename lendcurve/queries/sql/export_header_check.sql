WITH files AS (
    SELECT export_id, [name FOR name IN required IF NOT list_contains(names, name)] AS lacking,
           count(*) - 1 AS records, count(*) FILTER (len(fields) > width) AS overlong
    FROM export_layouts JOIN export_records USING (export_id)
    GROUP BY ALL
)
SELECT export_id, file_name,
       CASE WHEN lacking IS NULL THEN 'empty' WHEN len(lacking) > 0 THEN 'refused'
            ELSE 'accepted' END AS status,
       if(status = 'refused', array_to_string(lacking, ','), NULL) AS missing_columns,
       if(status = 'accepted', records, NULL) AS record_count,
       if(status = 'accepted', overlong, NULL) AS overlong_count
FROM ledger_exports LEFT JOIN files USING (export_id)
