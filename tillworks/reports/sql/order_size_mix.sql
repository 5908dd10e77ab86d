SELECT product_category, is_weekend,
    count(*) FILTER (amount_category = 'Small') AS small_count,
    count(*) FILTER (amount_category = 'Medium') AS medium_count,
    count(*) FILTER (amount_category = 'Large') AS large_count,
    sum(total_amount) AS revenue,
    coalesce(sum(total_amount) FILTER (amount_category = 'Large'), 0) / sum(total_amount)
        AS large_revenue_share
FROM sales
GROUP BY ALL
