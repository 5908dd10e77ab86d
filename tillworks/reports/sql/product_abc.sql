WITH totals AS (
    SELECT product_id, round(sum(total_amount) * 100) AS cents FROM sales GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(cents) OVER best_first AS so_far,
        sum(cents) OVER () AS overall
    FROM totals
    WINDOW best_first AS (ORDER BY cents DESC, product_id)
)
SELECT product_id, cents / 100 AS revenue, position, so_far / nullif(overall, 0) AS cumulative_share,
    CASE WHEN (so_far - cents) * 100 < overall * 80 THEN 'A'
        WHEN (so_far - cents) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
