SELECT row_number() OVER (
        ORDER BY round(sum(total_amount), 2) DESC, product_category NULLS FIRST
    )::INTEGER AS position,
    product_category, sum(total_amount) AS category_revenue,
    count(transaction_id) AS category_orders, avg(total_amount) AS avg_category_order_value,
    count(DISTINCT product_id) AS unique_products
FROM sales
GROUP BY product_category
QUALIFY position <= 20
