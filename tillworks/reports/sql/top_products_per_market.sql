WITH totals AS (
    SELECT customer_country, product_category, product_id, sum(total_amount) AS revenue
    FROM sales
    GROUP BY ALL
)
SELECT customer_country, product_category,
    row_number() OVER (market ORDER BY round(revenue, 2) DESC, product_id)::INTEGER AS position,
    product_id, revenue, revenue / sum(revenue) OVER market AS market_share
FROM totals
WINDOW market AS (PARTITION BY customer_country, product_category)
QUALIFY position <= 3
