WITH totals AS (
    SELECT product_id, product_category, sum(total_amount) AS total_revenue,
        sum(quantity)::BIGINT AS total_quantity_sold
    FROM sales
    GROUP BY ALL
)
SELECT row_number() OVER (
        ORDER BY round(total_revenue, 2) DESC, product_id, product_category NULLS FIRST
    )::INTEGER AS position,
    product_id, product_category, product_name, brand, total_revenue, total_quantity_sold,
    total_revenue / sum(total_revenue) OVER () AS revenue_share
FROM totals
LEFT JOIN shop_products USING (product_id)
QUALIFY position <= 15
