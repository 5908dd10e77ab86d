WITH accounts AS (
    SELECT customer_id, try_cast(signup_date AS DATE) AS signed_up
    FROM shop_customers
    WHERE regexp_full_match(signup_date, '\d{4}-\d\d-\d\d') AND signed_up IS NOT NULL
),
delays AS (
    SELECT a.customer_id, signed_up, min(day) - signed_up AS delay
    FROM accounts a
    LEFT JOIN dated_sales s ON s.customer_id = a.customer_id AND day >= signed_up
    GROUP BY a.customer_id, signed_up
)
SELECT date_trunc('month', signed_up)::DATE AS signup_month, count(*) AS accounts,
    count(delay) AS buyers, count(*) FILTER (delay <= 7) AS buyers_within_7_days,
    count(delay) / count(*) AS conversion_rate, avg(delay) AS avg_days_to_buy
FROM delays
GROUP BY ALL
