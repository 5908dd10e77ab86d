WITH daily AS (
    SELECT product_id, day, unit_price
    FROM history
    WHERE product_id IS NOT NULL AND unit_price > 0 AND NOT isnan(unit_price) AND day IS NOT NULL
    GROUP BY product_id, day, unit_price
    QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY count(*) DESC, unit_price) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
        - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY day) AS island
    FROM daily
)
SELECT product_id, min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY product_id ORDER BY min(day)) AS valid_to,
    unit_price, count(*) AS observed_days
FROM islands
GROUP BY product_id, unit_price, island
