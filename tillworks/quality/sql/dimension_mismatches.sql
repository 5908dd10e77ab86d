WITH failures AS (
    SELECT if(c.customer_id IS NULL, 'unknown_customer', 'country_differs') AS check_name,
        s.customer_id AS entity_id, total_amount
    FROM sales s
    LEFT JOIN shop_customers c ON c.customer_id = s.customer_id
    WHERE c.customer_id IS NULL OR country <> customer_country
    UNION ALL
    SELECT if(p.product_id IS NULL, 'unknown_product', 'category_differs'), s.product_id, total_amount
    FROM sales s
    LEFT JOIN shop_products p ON p.product_id = s.product_id
    WHERE p.product_id IS NULL OR category <> product_category
)
SELECT check_name, entity_id, count(*) AS sale_count, sum(total_amount) AS revenue
FROM failures
GROUP BY ALL
