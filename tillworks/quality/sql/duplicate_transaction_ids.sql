SELECT transaction_id, count(*) AS row_count, count(DISTINCT t) AS version_count,
    count(DISTINCT customer_id) AS customer_count,
    count(*) FILTER (status = 'completed') AS completed_rows,
    if(count(DISTINCT t) = 1, 'copy', 'conflict') AS kind
FROM raw_transactions t
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
