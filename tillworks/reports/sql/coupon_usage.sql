SELECT object ->> 'coupon_code' AS coupon_code, count(*) AS sale_count,
    sum(total_amount) AS revenue, avg(total_amount) AS avg_order_value,
    count(DISTINCT customer_id) AS unique_customers, min(day) AS first_used, max(day) AS last_used
FROM landed_sales
GROUP BY ALL
