WITH objects AS (SELECT object, file_name, drop_date FROM landed WHERE object IS NOT NULL)
SELECT field_name, field_name IN (SELECT column_name FROM (DESCRIBE raw_transactions)) AS in_schema,
    count(*) AS line_count, count(*) / (SELECT count(*) FROM objects) AS line_share,
    count(DISTINCT file_name) AS file_count, min(drop_date) AS first_drop_date,
    max(drop_date) AS last_drop_date
FROM (SELECT unnest(list_distinct(json_keys(object))) AS field_name, * FROM objects)
GROUP BY field_name
