SELECT row_number() OVER (ORDER BY hour_of_day NULLS FIRST)::INTEGER AS position, hour_of_day,
    sum(total_amount) AS hourly_revenue, count(transaction_id) AS hourly_orders,
    avg(total_amount) AS avg_order_value
FROM sales
GROUP BY hour_of_day
QUALIFY position <= 24
