SELECT status, count(*) AS count FROM raw_transactions GROUP BY status
