WITH buying_days AS (
    SELECT DISTINCT customer_id, day, min(day) OVER (PARTITION BY customer_id) AS first_day
    FROM dated_sales
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS transaction_date
    FROM buying_days
)
SELECT transaction_date,
    count(DISTINCT customer_id) FILTER (first_day = transaction_date) AS new_customers,
    count(DISTINCT customer_id) FILTER (day = transaction_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (day > transaction_date - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_30d
FROM calendar
LEFT JOIN buying_days ON day <= transaction_date AND day > transaction_date - 30
GROUP BY transaction_date
