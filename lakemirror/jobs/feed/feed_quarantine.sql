SELECT
    lsn, table_name, op, row_key, payload, reason, CASE reason WHEN 'bad_column' THEN column_name END AS column_name,
    (SELECT count(*) FROM change_feed f WHERE f.lsn = j.lsn) AS deliveries
FROM judged j
WHERE lsn > 100000000000000 AND reason IS NOT NULL
