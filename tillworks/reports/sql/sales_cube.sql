SELECT grouping(customer_country, product_category, payment_method)::INTEGER AS grouping_level,
    customer_country, product_category, payment_method, sum(total_amount) AS revenue,
    count(transaction_id) AS orders, count(DISTINCT customer_id) AS unique_customers
FROM sales
GROUP BY CUBE (customer_country, product_category, payment_method)
HAVING count(*) > 0
