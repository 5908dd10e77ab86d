WITH centred AS (
    SELECT category, product_id,
        ln(unit_price) - avg(ln(unit_price)) OVER product AS x,
        ln(quantity) - avg(ln(quantity)) OVER product AS y
    FROM sales
    JOIN shop_products USING (product_id)
    WHERE isfinite(unit_price) AND unit_price > 0
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY count(DISTINCT unit_price) OVER product >= 2
)
SELECT category, count(*) AS sale_count, count(DISTINCT product_id) AS product_count,
    sum(x * y) / sum(x * x) AS elasticity
FROM centred
GROUP BY category
HAVING count(*) >= 30
