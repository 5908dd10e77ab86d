WITH counts AS (
    SELECT column_name, spelling, count(*) AS row_count
    FROM raw_transactions
    UNPIVOT (spelling FOR column_name IN (payment_method, status, customer_country, product_category))
    GROUP BY ALL
)
SELECT *, first(spelling) OVER by_use AS usual_spelling,
    first(row_count) OVER by_use AS usual_row_count
FROM counts
WINDOW by_use AS (
    PARTITION BY column_name, nfc_normalize(lower(trim(spelling, ' ')))
    ORDER BY row_count DESC, spelling
)
QUALIFY spelling <> usual_spelling
