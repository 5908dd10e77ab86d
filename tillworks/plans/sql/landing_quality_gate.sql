WITH audit AS (
    SELECT file_name, count(line) AS line_count,
        count(line) FILTER (object IS NULL) AS malformed_lines,
        count(line) FILTER (broken_rule IS NULL) AS sale_lines,
        sum(total_amount) FILTER (broken_rule IS NULL) AS revenue
    FROM (SELECT DISTINCT file_name FROM txn_json_lines)
    LEFT JOIN landed USING (file_name)
    GROUP BY file_name
)
SELECT * EXCLUDE (revenue),
    CASE WHEN 100 * malformed_lines > line_count THEN 'damaged' WHEN sale_lines = 0 THEN 'no_sales'
        ELSE 'published' END AS decision,
    if(decision = 'published', sale_lines, 0) AS published_rows,
    if(decision = 'published', revenue, 0) AS published_revenue
FROM audit
