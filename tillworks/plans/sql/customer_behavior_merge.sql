WITH totals AS (
    SELECT customer_id, count(transaction_id) AS total_orders, sum(total_amount) AS total_spent,
        avg(total_amount) AS avg_order_value, min(day) AS first_purchase, max(day) AS last_purchase,
        (max(max(day)) OVER () - max(day))::INTEGER AS days_since_last_purchase,
        CASE WHEN bool_and(origin = 'file') THEN 'inserted'
            WHEN bool_or(origin = 'file') THEN 'updated' ELSE 'kept' END AS merge_action
    FROM (SELECT * FROM sales UNION ALL SELECT * FROM landed_sales)
    GROUP BY customer_id
)
SELECT totals.* EXCLUDE (merge_action), customer_segment, merge_action
FROM totals
JOIN spend_segments ON round(total_spent, 2) > above AND round(total_spent, 2) <= up_to
