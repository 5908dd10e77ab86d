SELECT row_number() OVER (ORDER BY day NULLS FIRST)::INTEGER AS position, day AS transaction_date,
    sum(total_amount) AS daily_revenue, count(transaction_id) AS daily_orders,
    avg(total_amount) AS avg_order_value, count(DISTINCT customer_id) AS unique_customers
FROM sales
GROUP BY day
QUALIFY position <= 20
