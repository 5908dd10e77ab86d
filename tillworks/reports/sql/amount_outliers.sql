WITH medians AS (
    SELECT product_id, count(*) AS product_sales,
        list(total_amount ORDER BY total_amount)[(count(*) + 1) // 2] AS median_amount
    FROM sales
    GROUP BY product_id
)
SELECT transaction_id, customer_id, product_id, quantity, total_amount, median_amount, product_sales
FROM sales
JOIN medians USING (product_id)
WHERE product_sales >= 5 AND round(total_amount * 100) > 10 * round(median_amount * 100)
