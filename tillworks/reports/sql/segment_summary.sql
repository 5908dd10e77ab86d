WITH accounts AS (
    SELECT customer_id, country, sum(total_amount) AS spend
    FROM shop_customers
    LEFT JOIN sales USING (customer_id)
    GROUP BY ALL
),
segments AS (
    SELECT country, coalesce(customer_segment, 'None') AS customer_segment, count(*) AS customers,
        coalesce(sum(spend), 0) AS revenue
    FROM accounts
    LEFT JOIN spend_segments ON round(spend, 2) > above AND round(spend, 2) <= up_to
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY country) AS customer_share FROM segments
