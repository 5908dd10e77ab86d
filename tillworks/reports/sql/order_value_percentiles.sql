SELECT product_category, count(*) AS sale_count,
    quantile_cont(total_amount, 0.25) AS p25, quantile_cont(total_amount, 0.5) AS p50,
    quantile_cont(total_amount, 0.9) AS p90, quantile_cont(total_amount, 0.99) AS p99,
    max(total_amount) AS max_amount
FROM sales
GROUP BY ALL
