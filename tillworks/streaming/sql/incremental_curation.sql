SELECT day AS transaction_date, count(*) AS curated_rows, sum(total_amount) AS revenue,
    count(DISTINCT file_name) AS file_count, count(*) FILTER (drop_date > day) AS late_rows
FROM landed_sales
GROUP BY day
