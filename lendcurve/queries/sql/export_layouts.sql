SELECT export_id, len(fields) AS width,
       [replace(regexp_replace(field, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '_', ' ')
        FOR field IN fields] AS names,
       ['Asset ID', 'Origination Date', 'Total Advance', 'Total EMI', 'Payment Date',
        'Payment Amount'] AS required
FROM export_records
WHERE record_no = 0
