SELECT count(*) AS raw_rows,
    count(*) FILTER (broken_rule = 'not_completed') AS not_completed,
    count(*) FILTER (broken_rule = 'bad_amount') AS bad_amount,
    count(*) FILTER (broken_rule = 'bad_quantity') AS bad_quantity,
    count(*) FILTER (broken_rule = 'missing_id') AS missing_id,
    count(*) FILTER (broken_rule IS NULL) AS clean_rows,
    count(*) FILTER (broken_rule IS NULL AND instant IS NULL) AS undated_clean_rows
FROM history
