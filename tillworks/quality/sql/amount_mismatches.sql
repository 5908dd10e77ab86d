SELECT topic_partition, record_offset, transaction_id, is_flash_sale, total_amount,
    unit_price * quantity * if(is_flash_sale, 0.7, 1) AS expected_amount
FROM purchases
WHERE isfinite(unit_price) AND isfinite(total_amount) AND abs(total_amount - expected_amount) > 0.0055
