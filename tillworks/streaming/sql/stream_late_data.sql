WITH offsets AS (
    SELECT topic_partition, min(record_offset) AS low, max(record_offset) AS high
    FROM txn_messages
    GROUP BY ALL
),
delivered AS (
    SELECT *, 3 * (record_offset - low) // (high - low + 1) AS delivery
    FROM sliding_purchases
    JOIN offsets USING (topic_partition)
),
limits AS (
    SELECT delivery, max(max("timestamp")) OVER (
        ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 60 SECOND AS closed_until
    FROM delivered
    GROUP BY delivery
)
SELECT window_start, window_end, product_category, sum(total_amount) AS revenue,
    count(transaction_id) AS order_count
FROM delivered
JOIN limits USING (delivery)
WHERE closed_until IS NULL OR window_end > closed_until
GROUP BY ALL
