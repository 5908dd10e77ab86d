SELECT topic_partition, record_offset, "timestamp",
    CASE
        WHEN value IS NULL OR regexp_full_match(text, ' *') THEN 'empty'
        WHEN object IS NULL THEN 'malformed'
        WHEN status IS NULL OR status NOT IN ('completed', 'pending', 'failed') THEN 'unknown_status'
        WHEN (quantity IS NULL AND json_type(object, 'quantity') <> 'NULL')
            OR (unit_price IS NULL AND json_type(object, 'unit_price') <> 'NULL')
            OR (total_amount IS NULL AND json_type(object, 'total_amount') <> 'NULL')
            OR (is_flash_sale IS NULL AND json_type(object, 'is_flash_sale') <> 'NULL')
            THEN 'mistyped'
    END AS reason,
    octet_length(value)::INTEGER AS value_bytes
FROM messages
WHERE reason IS NOT NULL
