WITH traces AS (
    SELECT customer_id, false AS is_account, day, total_amount FROM history
    UNION ALL
    SELECT customer_id, true,
        try_cast(regexp_extract(signup_date, '^\d{4}-\d\d-\d\d$') AS DATE), NULL
    FROM shop_customers
),
judged AS (
    SELECT *, customer_id IS NOT NULL
        AND coalesce(max(day) OVER (PARTITION BY customer_id) < DATE '2025-02-01', false) AS dormant
    FROM traces
)
SELECT if(dormant, 'ERASED', customer_id) AS customer_id, bool_or(is_account) AS has_account,
    count(*) FILTER (NOT is_account) AS history_rows, max(day) FILTER (NOT is_account) AS last_date,
    coalesce(sum(total_amount) FILTER (total_amount > 0 AND NOT isnan(total_amount)), 0) AS amount
FROM judged
WHERE NOT (dormant AND is_account)
GROUP BY 1
