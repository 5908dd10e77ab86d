WITH payments AS MATERIALIZED (
    SELECT transaction_id, status, "timestamp" AS seen
    FROM messages
    WHERE transaction_id IS NOT NULL AND status IN ('pending', 'completed', 'failed')
),
due AS (
    SELECT transaction_id, min(seen) AS pending_at
    FROM payments
    WHERE status = 'pending'
    GROUP BY transaction_id
    HAVING pending_at < (SELECT max(seen) FROM payments) - INTERVAL 11 MINUTE
)
SELECT due.transaction_id, pending_at, seen AS settled_at, coalesce(status, 'overdue') AS outcome
FROM due
LEFT JOIN payments ON payments.transaction_id = due.transaction_id AND status <> 'pending'
    AND seen BETWEEN pending_at AND pending_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY due.transaction_id ORDER BY seen, status) = 1
