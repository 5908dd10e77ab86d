WITH names AS (SELECT column_name FROM (DESCRIBE raw_transactions)),
texts AS (
    FROM (SELECT * EXCLUDE (quantity, unit_price, total_amount) FROM raw_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
numbers AS (
    FROM (SELECT quantity::DOUBLE AS quantity, unit_price, total_amount FROM raw_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
cells AS (
    SELECT column_name, cell, regexp_full_match(cell, ' *') AS is_blank, length(cell)::DOUBLE AS size
    FROM texts
    UNION ALL
    SELECT column_name, if(isnan(cell), 'NaN', if(cell = 0, '0', cell::VARCHAR)), isnan(cell),
        if(isnan(cell), NULL, cell)
    FROM numbers
)
SELECT names.column_name, count(cells.column_name) AS row_count,
    count(cells.column_name) - count(cell) AS null_count, count(*) FILTER (is_blank) AS blank_count,
    count(DISTINCT cell) AS distinct_count, min(size) AS min_value, max(size) AS max_value
FROM names
LEFT JOIN cells ON cells.column_name = names.column_name
GROUP BY names.column_name
