SELECT product_id, category, brand, max(day) AS last_sold,
    ((SELECT max(day) FROM dated_sales) - max(day))::INTEGER AS idle_days,
    coalesce(sum(total_amount), 0) AS past_revenue
FROM shop_products
LEFT JOIN dated_sales USING (product_id)
GROUP BY product_id, category, brand
HAVING last_sold IS NULL OR idle_days >= 30
