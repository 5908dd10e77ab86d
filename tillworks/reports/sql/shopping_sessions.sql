WITH attempts AS (
    SELECT customer_id, instant, status, total_amount,
        coalesce(instant > lag(instant) OVER in_order + INTERVAL 30 MINUTE, true) AS opens
    FROM history
    WHERE customer_id IS NOT NULL AND instant IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY instant)
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY customer_id ORDER BY instant) AS visit
    FROM attempts
)
SELECT customer_id, min(instant) AS session_start, max(instant) AS session_end,
    count(*) AS attempts, count(*) FILTER (status = 'completed') AS completed,
    count(*) FILTER (status = 'failed') AS failed,
    coalesce(sum(total_amount) FILTER (
        status = 'completed' AND total_amount > 0 AND NOT isnan(total_amount)), 0) AS revenue
FROM numbered
GROUP BY customer_id, visit
