SELECT brand, count(DISTINCT p.product_id) AS listed_products,
    count(DISTINCT s.product_id) AS sold_products, coalesce(sum(total_amount), 0) AS revenue,
    coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT customer_id) AS unique_customers
FROM shop_products p
LEFT JOIN sales s ON s.product_id = p.product_id
GROUP BY brand
