WITH calendar AS (
    SELECT product_category,
        unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM dated_sales))::DATE
            AS transaction_date
    FROM (SELECT DISTINCT product_category FROM dated_sales)
),
daily AS (
    SELECT c.product_category, c.transaction_date, coalesce(sum(total_amount), 0) AS revenue
    FROM calendar c
    LEFT JOIN dated_sales s
        ON s.day = c.transaction_date AND s.product_category IS NOT DISTINCT FROM c.product_category
    GROUP BY ALL
)
SELECT *, avg(revenue) OVER (days ROWS 6 PRECEDING) AS moving_avg_7d,
    sum(revenue) OVER days AS cumulative_revenue,
    revenue / nullif(lag(revenue, 7) OVER days, 0) AS week_ratio
FROM daily
WINDOW days AS (PARTITION BY product_category ORDER BY transaction_date)
