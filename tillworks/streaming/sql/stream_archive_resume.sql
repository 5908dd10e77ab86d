WITH middles AS (
    SELECT topic_partition, min(record_offset)::HUGEINT + max(record_offset) AS twice_the_middle
    FROM txn_messages
    GROUP BY ALL
)
SELECT topic_partition,
    count(*) FILTER (2 * record_offset::HUGEINT <= twice_the_middle) AS first_run_rows,
    count(*) AS archived_rows, count(DISTINCT record_offset) AS distinct_offsets,
    max(record_offset) AS last_offset, count(transaction_id) AS total_transaction,
    sum(total_amount) AS revenue
FROM purchases
JOIN middles USING (topic_partition)
GROUP BY topic_partition
