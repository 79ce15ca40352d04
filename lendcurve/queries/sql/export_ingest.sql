SELECT * EXCLUDE (cells, places),
       list_aggregate([cell FOR cell, place IN cells IF NOT list_contains(places, place)],
                      'string_agg', '|') AS remark
FROM export_fields
