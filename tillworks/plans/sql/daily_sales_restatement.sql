WITH flagged AS (
    SELECT *, drop_date > (SELECT max(drop_date) FROM txn_json_lines) - 7 AS is_new FROM landed_sales
)
SELECT day AS transaction_date, sum(total_amount) AS daily_revenue,
    count(transaction_id) AS daily_orders, count(DISTINCT customer_id) AS unique_customers,
    sum(total_amount) FILTER (NOT is_new) AS previous_revenue,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'restated' ELSE 'kept'
    END AS refresh_action
FROM flagged
GROUP BY day
