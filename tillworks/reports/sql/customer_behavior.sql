WITH totals AS (
    SELECT customer_id, count(transaction_id) AS total_orders, sum(total_amount) AS total_spent,
        avg(total_amount) AS avg_order_value, min(day) AS first_purchase, max(day) AS last_purchase,
        (max(max(day)) OVER () - max(day))::INTEGER AS days_since_last_purchase
    FROM sales
    GROUP BY customer_id
)
SELECT totals.*, customer_segment
FROM totals
JOIN spend_segments ON round(total_spent, 2) > above AND round(total_spent, 2) <= up_to
