WITH streamed AS (
    SELECT *
    FROM messages
    WHERE broken_rule IS NULL
    QUALIFY transaction_id IS NULL OR row_number() OVER (
        PARTITION BY transaction_id ORDER BY "timestamp", topic_partition, record_offset) = 1
),
counted AS (
    SELECT * FROM sales
    UNION ALL
    SELECT * FROM streamed ANTI JOIN sales USING (transaction_id)
)
SELECT day AS transaction_date, sum(total_amount) AS daily_revenue,
    count(transaction_id) AS daily_orders, count(DISTINCT customer_id) AS unique_customers,
    count(*) FILTER (origin = 'topic') AS stream_rows
FROM counted
GROUP BY day
