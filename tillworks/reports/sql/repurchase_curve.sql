WITH customers AS (SELECT list(DISTINCT day ORDER BY day) AS days FROM dated_sales GROUP BY customer_id),
watched AS (
    SELECT coalesce(days[2], (SELECT max(day) FROM dated_sales)) - days[1] AS span,
        len(days) > 1 AS came_back
    FROM customers
),
spans AS (
    SELECT days_since_first, count(*) AS waiting,
        count(*) FILTER (came_back AND span = days_since_first) AS returned
    FROM (SELECT DISTINCT span::INTEGER AS days_since_first FROM watched)
    JOIN watched ON span >= days_since_first
    GROUP BY days_since_first
)
SELECT *, 1 - product(1 - returned / waiting) OVER (ORDER BY days_since_first) AS share_returned
FROM spans
