SELECT payment_method, customer_country, count(*) AS attempts,
    count(*) FILTER (status = 'completed') AS completed,
    count(*) FILTER (status = 'pending') AS pending,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status IS NULL OR status NOT IN ('completed', 'pending', 'failed')) AS other,
    failed / nullif(completed + failed, 0) AS failure_rate,
    coalesce(sum(total_amount) FILTER (
        status = 'failed' AND total_amount > 0 AND NOT isnan(total_amount)), 0) AS failed_amount
FROM raw_transactions
GROUP BY payment_method, customer_country
