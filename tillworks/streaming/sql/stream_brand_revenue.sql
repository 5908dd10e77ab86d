SELECT date_trunc('hour', "timestamp") AS hour_start, brand, country, sum(total_amount) AS revenue,
    count(transaction_id) AS order_count
FROM purchases
LEFT JOIN shop_products USING (product_id)
LEFT JOIN shop_customers USING (customer_id)
GROUP BY ALL
