SELECT product_id, product_category, sum(quantity)::BIGINT AS total_quantity_sold,
    sum(total_amount) AS total_revenue, count(transaction_id) AS times_purchased,
    count(DISTINCT customer_id) AS unique_customers
FROM sales
GROUP BY ALL
ORDER BY total_revenue DESC
