WITH totals AS (
    SELECT customer_id, sum(total_amount) AS total_spent, count(transaction_id) AS total_orders
    FROM sales
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY round(total_spent, 2) DESC, customer_id)::INTEGER AS position,
    customer_id, name, country, total_spent, total_orders, customer_segment
FROM totals
LEFT JOIN shop_customers USING (customer_id)
JOIN spend_segments ON round(total_spent, 2) > above AND round(total_spent, 2) <= up_to
QUALIFY position <= 15
