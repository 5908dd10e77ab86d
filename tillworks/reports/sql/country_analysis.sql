SELECT customer_country, sum(total_amount) AS total_revenue, count(transaction_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers, avg(total_amount) AS avg_order_value
FROM sales
GROUP BY ALL
ORDER BY total_revenue DESC
