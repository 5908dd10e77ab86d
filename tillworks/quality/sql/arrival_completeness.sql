WITH delays AS (
    SELECT greatest(drop_date - day, 0)::INTEGER AS delay_days, count(*) AS sale_count,
        sum(total_amount) AS revenue
    FROM landed_sales
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    sum(sale_count) OVER (ORDER BY delay_days) / sum(sale_count) OVER () AS sales_landed,
    sum(revenue) OVER (ORDER BY delay_days) / sum(revenue) OVER () AS revenue_landed
FROM delays
