WITH RECURSIVE members AS (SELECT DISTINCT customer_id, instant, product_id FROM dated_sales),
overall AS (SELECT count(DISTINCT (customer_id, instant)) AS baskets FROM members),
occurrences AS (
    SELECT customer_id, instant, [product_id] AS itemset FROM members
    UNION ALL
    SELECT customer_id, instant, list_append(itemset, product_id)
    FROM occurrences
    JOIN members USING (customer_id, instant)
    WHERE product_id > itemset[-1]
    QUALIFY count(*) OVER (PARTITION BY itemset, product_id) >= 3
)
SELECT array_to_string(itemset, ',') AS products, len(itemset)::INTEGER AS set_size,
    count(*) AS basket_count, count(*) / (SELECT baskets FROM overall) AS support
FROM occurrences
WHERE len(itemset) >= 2
GROUP BY itemset
HAVING count(*) * 10000 >= (SELECT baskets FROM overall)
