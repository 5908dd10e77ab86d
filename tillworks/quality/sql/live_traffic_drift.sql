WITH payments AS (
    SELECT origin, status, product_category, lower(trim(payment_method, ' ')) AS payment_method,
        lower(trim(customer_country, ' ')) AS customer_country, (hour_of_day // 3)::TEXT AS hours,
        CASE WHEN total_amount > 0 AND isfinite(total_amount) THEN amount_category END AS order_size
    FROM judged_rows
    WHERE origin IN ('history', 'topic')
),
counts AS (
    SELECT feature, count(*) FILTER (origin = 'history') AS stored,
        count(*) FILTER (origin = 'topic') AS live
    FROM payments
    UNPIVOT INCLUDE NULLS (
        label FOR feature
        IN (status, product_category, payment_method, customer_country, hours, order_size)
    )
    GROUP BY feature, label
),
shares AS (
    SELECT *, (stored + 0.5) / sum(stored + 0.5) OVER (PARTITION BY feature) AS p,
        (live + 0.5) / sum(live + 0.5) OVER (PARTITION BY feature) AS q
    FROM counts
)
SELECT feature, sum(stored)::BIGINT AS expected_rows, sum(live)::BIGINT AS actual_rows,
    coalesce(sum(live) FILTER (stored = 0), 0)::BIGINT AS unseen_rows,
    sum((q - p) * ln(q / p)) AS stability_index
FROM shares
GROUP BY feature
