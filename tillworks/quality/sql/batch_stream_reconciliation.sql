WITH amounts AS (
    SELECT max(total_amount) FILTER (origin = 'history') AS in_batch,
        max(total_amount) FILTER (origin = 'topic') AS in_stream
    FROM (SELECT * FROM history UNION ALL SELECT * FROM messages)
    WHERE status = 'completed' AND transaction_id IS NOT NULL AND isfinite(total_amount)
    GROUP BY transaction_id
)
SELECT CASE WHEN in_stream IS NULL THEN 'batch_only' WHEN in_batch IS NULL THEN 'stream_only'
        WHEN abs(in_batch - in_stream) > 0.005 THEN 'amount_differs' ELSE 'match' END AS outcome,
    count(*) AS id_count, sum(in_batch) AS batch_amount, sum(in_stream) AS stream_amount
FROM amounts
GROUP BY ALL
