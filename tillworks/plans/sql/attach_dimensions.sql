SELECT transaction_id, customer_id, product_id, quantity, country AS customer_country,
    category AS product_category, price AS unit_price,
    round(try_cast(price AS DECIMAL(23, 10)) * quantity, 2)::DOUBLE AS total_amount
FROM raw_transactions
JOIN shop_customers USING (customer_id)
JOIN shop_products USING (product_id)
