WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, "timestamp") - to_minutes(unnest([0, 5])) AS window_start
    FROM messages
    WHERE customer_id IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, customer_id,
    count(*) AS message_count, count(*) FILTER (status = 'failed') AS failed_count,
    coalesce(sum(total_amount) FILTER (status = 'failed'), 0) AS failed_amount
FROM windowed
GROUP BY window_start, customer_id
HAVING failed_count >= 5 AND 2 * failed_count > message_count
