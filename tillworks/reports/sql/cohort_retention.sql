WITH weekly AS (
    SELECT customer_id, total_amount, date_trunc('week', day)::DATE AS monday,
        min(date_trunc('week', day)::DATE) OVER (PARTITION BY customer_id) AS cohort_week
    FROM dated_sales
),
sizes AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weekly GROUP BY ALL)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS week_number, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention, sum(total_amount) AS revenue
FROM weekly
JOIN sizes USING (cohort_week)
GROUP BY cohort_week, monday, cohort_size
