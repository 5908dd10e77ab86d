WITH attempts AS MATERIALIZED (
    SELECT transaction_id, customer_id, product_id, payment_method, status, instant
    FROM history
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND instant IS NOT NULL
),
failures AS (
    SELECT transaction_id, customer_id, product_id, payment_method, instant AS failed_at, (
        SELECT min(c.instant)
        FROM attempts c
        WHERE c.status = 'completed' AND c.customer_id = f.customer_id
            AND c.product_id = f.product_id
            AND c.instant > f.instant AND c.instant <= f.instant + INTERVAL 24 HOUR
    ) AS recovered_at
    FROM attempts f
    WHERE status = 'failed'
)
SELECT *, (epoch_us(recovered_at) - epoch_us(failed_at)) // 1000000 AS seconds_to_recover
FROM failures
