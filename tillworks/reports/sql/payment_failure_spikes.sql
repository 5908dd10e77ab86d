WITH days AS (
    SELECT payment_method, day AS transaction_date, count(*) AS decided,
        count(*) FILTER (status = 'failed') AS failed
    FROM history
    WHERE status IN ('completed', 'failed') AND day IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT today.*, sum(past.decided) AS n, sum(past.failed) AS k,
        (today.failed + k) / (today.decided + n) AS pooled,
        greatest(weighted_avg((past.failed / past.decided) ^ 2, past.decided) - (k / n) ^ 2, 0)
            AS wobble
    FROM days today
    LEFT JOIN days past ON past.payment_method IS NOT DISTINCT FROM today.payment_method
        AND today.transaction_date - past.transaction_date BETWEEN 1 AND 28
    GROUP BY today.payment_method, today.transaction_date, today.decided, today.failed
)
SELECT payment_method, transaction_date, decided, failed, k / n AS usual_rate,
    (failed / decided - usual_rate)
        / nullif(sqrt(pooled * (1 - pooled) * (1 / decided + 1 / n) + wobble), 0) AS z_score,
    coalesce(
        z_score > 4 AND failed >= 10 AND 2 * failed * (n - k) > 3 * k * (decided - failed), false
    ) AS is_spike
FROM compared
