SELECT row_number() OVER (
        ORDER BY round(sum(total_amount), 2) DESC, customer_country NULLS FIRST
    )::INTEGER AS position,
    customer_country, sum(total_amount) AS total_revenue, count(transaction_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers, avg(total_amount) AS avg_order_value
FROM sales
GROUP BY customer_country
QUALIFY position <= 20
