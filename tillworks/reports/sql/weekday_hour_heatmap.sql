WITH grid AS (
    SELECT (n // 24 + 1)::INTEGER AS day_of_week, (n % 24)::INTEGER AS hour_of_day
    FROM range(168) AS hours (n)
)
SELECT day_of_week, hour_of_day, day_of_week IN (1, 7) AS is_weekend,
    coalesce(sum(total_amount), 0) AS revenue, count(transaction_id) AS orders,
    revenue / sum(sum(total_amount)) OVER () AS revenue_share
FROM grid
LEFT JOIN dated_sales USING (day_of_week, hour_of_day)
GROUP BY day_of_week, hour_of_day
