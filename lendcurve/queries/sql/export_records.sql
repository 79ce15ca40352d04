WITH files AS (
    SELECT export_id,
           [regexp_replace(record, '\r$', '')
            FOR record IN regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''),
                                             '(?:"[^"]*"|[^"\n])+')
            IF record <> chr(13)] AS records
    FROM ledger_exports
)
SELECT export_id, record_no,
       [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1)] AS fields
FROM (SELECT export_id, unnest(records) AS record, unnest(range(len(records))) AS record_no
      FROM files)
