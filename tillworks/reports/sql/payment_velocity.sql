WITH instants AS (
    SELECT customer_id, instant AS attempted_at, count(*) AS attempts,
        count(*) FILTER (status = 'failed') AS failures
    FROM history
    WHERE customer_id IS NOT NULL AND instant IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (sum(attempts) OVER last_hour - attempts)::BIGINT AS attempts_last_hour,
    (sum(failures) OVER last_hour - failures)::BIGINT AS failures_last_hour,
    (sum(attempts) OVER last_day - attempts)::BIGINT AS attempts_last_day,
    (sum(failures) OVER last_day - failures)::BIGINT AS failures_last_day
FROM instants
WINDOW last_hour AS (PARTITION BY customer_id ORDER BY attempted_at RANGE INTERVAL 1 HOUR PRECEDING),
    last_day AS (PARTITION BY customer_id ORDER BY attempted_at RANGE INTERVAL 24 HOUR PRECEDING)
