WITH keyed AS (
    SELECT transaction_id, total_amount, unnest([
        {report: 'sales_performance', group_key: day::VARCHAR, second_key: NULL},
        {report: 'customer_behavior', group_key: customer_id, second_key: NULL},
        {report: 'product_performance', group_key: product_id, second_key: product_category},
        {report: 'hourly_patterns', group_key: hour_of_day::VARCHAR, second_key: NULL},
        {report: 'country_analysis', group_key: customer_country, second_key: NULL},
        {report: 'category_analysis', group_key: product_category, second_key: NULL}
    ], recursive := true)
    FROM landed_sales
)
SELECT report, group_key, second_key, sum(total_amount) AS revenue, count(transaction_id) AS orders
FROM keyed
GROUP BY ALL
