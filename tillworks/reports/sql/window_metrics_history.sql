WITH windowed AS (
    SELECT *, time_bucket(to_seconds(window_seconds), "timestamp") AS window_start
    FROM (SELECT *, unnest([60, 300, 3600]) AS window_seconds FROM purchases)
)
SELECT window_seconds, window_start, window_start + to_seconds(window_seconds) AS window_end,
    product_category, sum(total_amount) AS revenue, count(transaction_id) AS order_count,
    avg(total_amount) AS avg_order_value, count(DISTINCT customer_id) AS unique_customers,
    sum(quantity)::BIGINT AS total_items_sold
FROM windowed
GROUP BY ALL
