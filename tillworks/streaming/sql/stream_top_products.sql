WITH totals AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, "timestamp") AS window_start, product_id,
        sum(total_amount) AS revenue, count(transaction_id) AS order_count
    FROM purchases
    WHERE product_id IS NOT NULL AND total_amount > 0 AND NOT isnan(total_amount)
    GROUP BY ALL
)
SELECT window_start, row_number() OVER (
        PARTITION BY window_start ORDER BY round(revenue, 2) DESC, product_id)::INTEGER AS position,
    product_id, revenue, order_count
FROM totals
QUALIFY position <= 5
