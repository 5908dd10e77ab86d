WITH delays AS (
    SELECT total_amount, epoch_us(max("timestamp") OVER earlier) - epoch_us("timestamp") AS delay
    FROM purchases
    WINDOW earlier AS (PARTITION BY topic_partition ORDER BY record_offset)
),
limits AS (SELECT unnest([0, 10, 30, 60, 300, 900, 3600]) AS limit_seconds)
SELECT limit_seconds, count(delay) AS late_messages,
    count(delay) / nullif((SELECT count(*) FROM delays), 0) AS late_share,
    coalesce(sum(total_amount), 0) AS late_revenue
FROM limits
LEFT JOIN delays ON delay > limit_seconds::BIGINT * 1000000
GROUP BY limit_seconds
