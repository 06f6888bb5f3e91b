SELECT
    flow_name, table_name,
    count(*) FILTER (op = 'I') AS inserts, count(*) FILTER (op = 'U') AS updates, count(*) FILTER (op = 'D') AS deletes,
    max(lsn) AS last_lsn
FROM accepted
GROUP BY flow_name, table_name
