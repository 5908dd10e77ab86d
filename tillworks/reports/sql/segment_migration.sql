WITH monthly AS (
    SELECT customer_id, date_trunc('month', day)::DATE AS first_day, sum(total_amount) AS spend
    FROM dated_sales
    GROUP BY ALL
),
segmented AS (
    SELECT *, (first_day + INTERVAL 1 MONTH)::DATE AS next_first_day
    FROM monthly
    JOIN spend_segments ON round(spend, 2) > above AND round(spend, 2) <= up_to
)
SELECT coalesce(later.first_day, earlier.next_first_day) AS month_start,
    coalesce(earlier.customer_segment, 'None') AS from_segment,
    coalesce(later.customer_segment, 'None') AS to_segment,
    count(*) AS customers, coalesce(sum(later.spend), 0) AS revenue
FROM segmented earlier
FULL JOIN segmented later
    ON later.customer_id = earlier.customer_id AND later.first_day = earlier.next_first_day
WHERE month_start > (SELECT min(first_day) FROM monthly)
    AND month_start <= (SELECT max(first_day) FROM monthly)
GROUP BY ALL
