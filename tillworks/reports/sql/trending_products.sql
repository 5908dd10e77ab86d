WITH aged AS (SELECT product_id, quantity, max(day) OVER () - day AS age FROM dated_sales),
weeks AS (
    SELECT product_id, coalesce(sum(quantity) FILTER (age < 7), 0)::BIGINT AS latest_units,
        coalesce(sum(quantity) FILTER (age BETWEEN 7 AND 13), 0)::BIGINT AS prior_units,
        latest_units - prior_units AS unit_gain
    FROM aged
    GROUP BY product_id
)
SELECT row_number() OVER (ORDER BY unit_gain DESC, product_id)::INTEGER AS position, *
FROM weeks
WHERE unit_gain > 0
QUALIFY position <= 20
