SELECT transaction_id, customer_id, product_id, quantity, unit_price, total_amount,
    day AS transaction_date, payment_method, status, customer_country, product_category,
    instant AS transaction_timestamp
FROM sales
