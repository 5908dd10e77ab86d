SELECT (row_number() OVER (ORDER BY file_name, line_no))::INTEGER AS position, file_name,
    transaction_id, customer_id, product_id, quantity, unit_price, total_amount, transaction_date,
    payment_method, status, customer_country, product_category, count(*) OVER () AS raw_rows
FROM landed
QUALIFY position <= 5
