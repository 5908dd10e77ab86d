SELECT transaction_id, customer_id, product_id, total_amount, day AS transaction_date,
    product_category, amount_category
FROM sales
ORDER BY ALL NULLS LAST
LIMIT 5
