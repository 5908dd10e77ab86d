SELECT file_name, line_no, if(object IS NULL, 'malformed', broken_rule) AS reason, line
FROM landed
WHERE broken_rule IS NOT NULL
