WITH delays AS (
    SELECT topic_partition, record_offset, greatest(0, max(epoch_us("timestamp")) OVER (
        PARTITION BY topic_partition ORDER BY record_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us("timestamp")) AS delay
    FROM txn_messages
)
SELECT topic_partition, count(*) AS record_count, min(record_offset) AS first_offset,
    max(record_offset) AS last_offset, last_offset - first_offset + 1 - count(*) AS missing_offsets,
    count(*) FILTER (delay > 0) AS out_of_order,
    count(*) FILTER (delay > 60000000) AS over_one_minute, max(delay) // 1000 AS max_delay_ms
FROM delays
GROUP BY topic_partition
