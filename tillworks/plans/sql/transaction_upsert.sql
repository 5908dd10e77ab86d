SELECT transaction_id, customer_id, total_amount, status, transaction_date,
    "timestamp" AS updated_at,
    CASE WHEN origin = 'history' THEN 'kept'
        WHEN bool_or(origin = 'history') OVER (PARTITION BY transaction_id) THEN 'updated'
        ELSE 'inserted' END AS merge_action
FROM (SELECT * FROM history UNION ALL SELECT * FROM messages)
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY "timestamp" DESC NULLS LAST, topic_partition DESC, record_offset DESC,
        transaction_date DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST,
        customer_id DESC NULLS LAST
) = 1
