WITH monthly AS (
    SELECT date_trunc('month', day)::DATE AS month, product_category, product_id,
        sum(total_amount) AS amount, sum(quantity) AS units, amount / units AS price
    FROM dated_sales
    GROUP BY 1, 2, 3
)
SELECT coalesce(now.month, (past.month + INTERVAL 1 MONTH)::DATE) AS month_start,
    coalesce(now.product_category, past.product_category) AS product_category,
    coalesce(sum(past.amount), 0) AS previous_revenue,
    coalesce(sum((now.units - past.units) * past.price), 0) AS volume_effect,
    coalesce(sum((now.price - past.price) * now.units), 0) AS price_effect,
    coalesce(sum(now.amount) FILTER (past.month IS NULL), 0) AS gained_products_effect,
    coalesce(-sum(past.amount) FILTER (now.month IS NULL), 0) AS lost_products_effect,
    coalesce(sum(now.amount), 0) AS revenue
FROM monthly now
FULL JOIN monthly past ON now.month = past.month + INTERVAL 1 MONTH
    AND now.product_id = past.product_id
    AND now.product_category IS NOT DISTINCT FROM past.product_category
WHERE month_start > (SELECT min(month) FROM monthly)
    AND month_start <= (SELECT max(month) FROM monthly)
GROUP BY 1, 2
