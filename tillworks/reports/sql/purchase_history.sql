SELECT customer_id, instant AS checkout_time, row_number() OVER in_order AS checkout_number,
    sum(total_amount) AS amount,
    (epoch_us(instant) - epoch_us(lag(instant) OVER in_order)) // 1000000 AS seconds_since_previous,
    sum(sum(total_amount)) OVER in_order AS spent_so_far
FROM dated_sales
GROUP BY customer_id, instant
WINDOW in_order AS (PARTITION BY customer_id ORDER BY instant)
