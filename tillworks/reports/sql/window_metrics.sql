SELECT window_start, window_end, product_category, sum(total_amount) AS revenue,
    count(transaction_id) AS order_count, avg(total_amount) AS avg_order_value,
    count(DISTINCT customer_id) AS unique_customers, sum(quantity)::BIGINT AS total_items_sold
FROM sliding_purchases
GROUP BY ALL
