WITH RECURSIVE members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT customer_id, instant, product_id FROM dated_sales)
),
links AS (
    SELECT a.product_id, b.product_id AS other_id
    FROM members a
    JOIN members b USING (customer_id, instant)
    WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
    HAVING count(*) >= 2 AND count(*) * 20 >= a.baskets + b.baskets - count(*)
),
reached AS (
    SELECT DISTINCT product_id, product_id AS relative FROM members
    UNION
    SELECT other_id, relative FROM reached JOIN links USING (product_id) WHERE relative < other_id
),
families AS (SELECT product_id, min(relative) AS family_id FROM reached GROUP BY ALL)
SELECT product_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size,
    (SELECT count(*) FROM links WHERE links.product_id = families.product_id) AS link_count
FROM families
