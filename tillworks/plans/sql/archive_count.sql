SELECT count(transaction_id) AS total_transaction FROM purchases
