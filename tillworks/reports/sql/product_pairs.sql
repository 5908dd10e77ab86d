WITH members AS (SELECT DISTINCT customer_id, instant, product_id FROM dated_sales),
own AS (SELECT product_id, count(*) AS baskets FROM members GROUP BY ALL),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets
    FROM members a
    JOIN members b USING (customer_id, instant)
    WHERE a.product_id < b.product_id
    GROUP BY ALL
)
SELECT pairs.*, a.baskets AS baskets_a, b.baskets AS baskets_b,
    pair_baskets / a.baskets AS confidence,
    pair_baskets * (SELECT count(DISTINCT (customer_id, instant)) FROM members)
        / (a.baskets * b.baskets) AS lift
FROM pairs
JOIN own a ON a.product_id = product_a
JOIN own b ON b.product_id = product_b
WHERE pair_baskets >= 3
