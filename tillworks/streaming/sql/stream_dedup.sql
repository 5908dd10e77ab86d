SELECT DISTINCT ON (value, "timestamp")
    transaction_id, customer_id, product_id, quantity, total_amount, event_timestamp, "timestamp"
FROM purchases
