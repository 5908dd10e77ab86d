WITH measures AS (
    SELECT customer_id, (max(max(day)) OVER () - max(day))::INTEGER AS recency_days,
        count(*) AS frequency, round(sum(total_amount), 2) AS monetary
    FROM dated_sales
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM measures
