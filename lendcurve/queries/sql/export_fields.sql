WITH loaded AS (
    SELECT export_id, record_no, [list_position(names, name) FOR name IN required] AS places,
           [if(list_contains(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL',
                              'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND',
                              '1.#QNAN', '-1.#QNAN'], field), NULL, field)
            FOR field IN fields] AS cells
    FROM export_layouts JOIN export_records USING (export_id)
    WHERE record_no > 0 AND list_has_all(names, required) AND len(fields) <= width
)
SELECT export_id, record_no,
       nullif(regexp_replace(trim(cells[places[1]], ' '), '^0*([0-9]+)$', '\1'), '') AS asset_id,
       cells[places[2]] AS origination_date, cells[places[3]] AS total_advance,
       cells[places[4]] AS total_emi, cells[places[5]] AS payment_date,
       cells[places[6]] AS payment_amount, cells, places
FROM loaded
