WITH by_key AS (
    SELECT 'first_days' AS view_name, row_number() OVER (ORDER BY day NULLS FIRST) AS position,
        day::VARCHAR AS label, sum(total_amount) AS measure, 20 AS places
    FROM sales GROUP BY day
    UNION ALL
    SELECT 'hours', row_number() OVER (ORDER BY hour_of_day NULLS FIRST), hour_of_day::VARCHAR,
        sum(total_amount), 24
    FROM sales GROUP BY hour_of_day
),
keyed AS (
    SELECT total_amount, unnest([
        {view_name: 'top_customers', label: customer_id, second_key: NULL, places: 15},
        {view_name: 'top_products', label: product_id, second_key: product_category, places: 15},
        {view_name: 'top_countries', label: customer_country, second_key: NULL, places: 20},
        {view_name: 'top_categories', label: product_category, second_key: NULL, places: 20}
    ], recursive := true)
    FROM sales
),
by_revenue AS (
    SELECT view_name, row_number() OVER (
            PARTITION BY view_name
            ORDER BY round(sum(total_amount), 2) DESC, label NULLS FIRST, second_key NULLS FIRST),
        label, sum(total_amount), places
    FROM keyed
    GROUP BY view_name, label, second_key, places
)
SELECT view_name, position::INTEGER AS position, label, measure
FROM (SELECT * FROM by_key UNION ALL SELECT * FROM by_revenue)
WHERE position <= places
UNION ALL
SELECT 'archive_count', 1, NULL, count(transaction_id) FROM purchases
