WITH written AS (
    SELECT export_id, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS header
    FROM export_records
    WHERE record_no = 0
), trimmed AS (
    SELECT *, regexp_replace(header, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS name
    FROM written
)
SELECT export_id, field_no, header,
       if(replace(name, '_', ' ') IN ('Asset ID', 'Origination Date', 'Total Advance', 'Total EMI',
                                      'Payment Date', 'Payment Amount'),
          lower(replace(name, ' ', '_')), name) AS column_name
FROM trimmed
