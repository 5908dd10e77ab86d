-- DuckDB relations that the SQL statements of the queries build on. Times are UTC, without a zone.
WITH
json_texts AS NOT MATERIALIZED (
    SELECT 'file' AS origin, *, line AS text FROM txn_json_lines
    UNION ALL BY NAME
    SELECT 'topic' AS origin, * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp"),
        try(decode(value)) AS text
    FROM txn_messages
),
json_objects AS NOT MATERIALIZED (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object
    FROM json_texts
),
all_rows AS NOT MATERIALIZED (
    SELECT 'history' AS origin, * FROM raw_transactions
    UNION ALL BY NAME
    SELECT *,
        object ->> 'transaction_id' AS transaction_id,
        object ->> 'customer_id' AS customer_id,
        object ->> 'product_id' AS product_id,
        CASE WHEN json_type(object, 'quantity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(object ->> 'quantity' AS INTEGER) END AS quantity,
        CASE WHEN json_type(object, 'unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(object ->> 'unit_price' AS DOUBLE) END AS unit_price,
        CASE WHEN json_type(object, 'total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(object ->> 'total_amount' AS DOUBLE) END AS total_amount,
        object ->> 'transaction_date' AS transaction_date,
        object ->> 'payment_method' AS payment_method,
        object ->> 'status' AS status,
        object ->> 'customer_country' AS customer_country,
        object ->> 'product_category' AS product_category,
        object ->> 'event_timestamp' AS event_timestamp,
        object ->> 'source' AS source,
        CASE WHEN json_type(object, 'is_flash_sale') = 'BOOLEAN'
            THEN try_cast(object ->> 'is_flash_sale' AS BOOLEAN) END AS is_flash_sale,
        object ->> 'platform' AS platform
    FROM json_objects
),
time_parts AS NOT MATERIALIZED (
    SELECT *, regexp_extract(
        transaction_date,
        '^(\d{4}-\d\d-\d\d(?:[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d):(\d\d))?$',
        ['clock', 'sign', 'hours', 'minutes']
    ) AS parts
    FROM all_rows
),
judged_rows AS NOT MATERIALIZED (
    SELECT *,
        try_cast(parts.clock AS TIMESTAMP) - to_minutes(coalesce(
            try_cast(parts.sign || parts.hours AS INTEGER) * 60
            + try_cast(parts.sign || parts.minutes AS INTEGER), 0)) AS instant,
        instant::DATE AS day,
        CASE
            WHEN status IS DISTINCT FROM 'completed' THEN 'not_completed'
            WHEN total_amount IS NULL OR isnan(total_amount) OR total_amount <= 0 THEN 'bad_amount'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
            WHEN customer_id IS NULL OR product_id IS NULL THEN 'missing_id'
        END AS broken_rule,
        CASE WHEN total_amount < 50 THEN 'Small' WHEN total_amount < 200 THEN 'Medium' ELSE 'Large'
        END AS amount_category,
        hour(instant)::INTEGER AS hour_of_day,
        dayofweek(instant)::INTEGER + 1 AS day_of_week,
        coalesce(dayofweek(instant) IN (0, 6), false) AS is_weekend
    FROM time_parts
),
history AS NOT MATERIALIZED (SELECT * FROM judged_rows WHERE origin = 'history'),
sales AS NOT MATERIALIZED (SELECT * FROM history WHERE broken_rule IS NULL),
dated_sales AS NOT MATERIALIZED (SELECT * FROM sales WHERE instant IS NOT NULL),
landed AS NOT MATERIALIZED (
    SELECT * FROM judged_rows WHERE origin = 'file' AND regexp_matches(line, '\S')
),
landed_sales AS NOT MATERIALIZED (SELECT * FROM landed WHERE broken_rule IS NULL),
messages AS NOT MATERIALIZED (SELECT * FROM judged_rows WHERE origin = 'topic'),
purchases AS NOT MATERIALIZED (SELECT * FROM messages WHERE status = 'completed'),
sliding_purchases AS NOT MATERIALIZED (
    SELECT *, window_start + INTERVAL 60 SECOND AS window_end
    FROM (
        SELECT *, time_bucket(INTERVAL 30 SECOND, "timestamp") - to_seconds(unnest([0, 30]))
            AS window_start
        FROM purchases
    )
),
spend_segments (customer_segment, above, up_to) AS (
    VALUES ('VIP', 1000, 'inf'::DOUBLE), ('Premium', 500, 1000), ('Regular', 100, 500),
        ('Occasional', -1, 100)
)
