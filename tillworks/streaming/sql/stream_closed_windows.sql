WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end, max("timestamp") OVER () AS newest
    FROM purchases
)
SELECT window_start, window_end, platform, is_flash_sale, sum(total_amount) AS revenue,
    sum(quantity)::BIGINT AS total_items_sold, count(transaction_id) AS order_count
FROM windowed
WHERE window_end <= newest - INTERVAL 60 SECOND
GROUP BY ALL
