WITH totals AS (
    SELECT customer_id, count(transaction_id) AS total_orders, sum(total_amount) AS total_spent,
        min("timestamp") AS first_seen, max("timestamp") AS last_seen
    FROM messages
    WHERE broken_rule IS NULL
    GROUP BY customer_id
)
SELECT totals.*, customer_segment
FROM totals
JOIN spend_segments ON round(total_spent, 2) > above AND round(total_spent, 2) <= up_to
