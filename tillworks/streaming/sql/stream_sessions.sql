WITH attempts AS (
    SELECT customer_id, "timestamp" AS seen, status, total_amount,
        coalesce(seen > lag(seen) OVER in_order + INTERVAL 10 MINUTE, true) AS opens
    FROM messages
    WHERE customer_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY "timestamp")
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY customer_id ORDER BY seen) AS visit
    FROM attempts
)
SELECT customer_id, min(seen) AS first_seen, max(seen) AS last_seen, count(*) AS message_count,
    count(*) FILTER (status = 'completed') AS completed_count,
    coalesce(sum(total_amount) FILTER (status = 'completed'), 0) AS revenue
FROM numbered
GROUP BY customer_id, visit
HAVING last_seen <= (SELECT max(seen) FROM attempts) - INTERVAL 11 MINUTE
