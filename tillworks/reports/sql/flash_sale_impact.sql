SELECT product_category, platform,
    count(*) FILTER (is_flash_sale) AS flash_count,
    count(*) FILTER (is_flash_sale IS NOT TRUE) AS regular_count,
    coalesce(sum(total_amount) FILTER (is_flash_sale), 0) AS flash_revenue,
    coalesce(sum(total_amount) FILTER (is_flash_sale IS NOT TRUE), 0) AS regular_revenue,
    coalesce(sum(unit_price * quantity) FILTER (is_flash_sale), 0) AS flash_list_value,
    avg(quantity) FILTER (is_flash_sale) / avg(quantity) FILTER (is_flash_sale IS NOT TRUE)
        AS quantity_ratio
FROM purchases
WHERE quantity > 0 AND unit_price > 0 AND total_amount > 0
    AND NOT isnan(unit_price) AND NOT isnan(total_amount)
GROUP BY ALL
