SELECT
    table_name,
    count(*) FILTER (op = 'I') AS inserts_count,
    count(*) FILTER (op = 'U') AS updates_count,
    count(*) FILTER (op = 'D') AS deletes_count,
    count(*) AS total_count,
    max(end_time) AS last_updated_at
FROM synced
WHERE applied
GROUP BY table_name
