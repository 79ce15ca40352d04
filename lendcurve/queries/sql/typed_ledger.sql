WITH stripped AS (
    SELECT row_seq, asset_id, remark,
           regexp_replace(nullif(COLUMNS('_date$|^total_|_amount$'), ''),
                          '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    FROM installments
), parsed AS (
    SELECT row_seq, asset_id, remark,
           [CASE WHEN digits IN ('', '.') THEN 0
                 WHEN regexp_full_match(digits, '\+?(\d+\.?\d*|\.\d+)([eE]\+?\d+)?')
                 THEN try_cast(digits AS DECIMAL(18, 4)) END
            FOR digits IN [regexp_replace(field, '[-–—−, ]', '', 'g')
                           FOR field IN [total_advance, total_emi, payment_amount]]] AS amounts,
           [CASE WHEN regexp_full_match(field,
                    '(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})( \d\d?:\d\d(:\d\d)?)?|\d\d?-\w{3}-\d{4}')
                 THEN try_strptime(field, ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S',
                                           '%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S',
                                           '%d-%b-%Y']) END
            FOR field IN [origination_date, payment_date]] AS dates
    FROM stripped
)
SELECT row_seq, asset_id, dates[1] AS origination_date, amounts[1] AS total_advance,
       amounts[2] AS total_emi, dates[2] AS payment_date, amounts[3] AS payment_amount, remark
FROM parsed
