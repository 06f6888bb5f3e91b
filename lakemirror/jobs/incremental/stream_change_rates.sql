SELECT
    table_name, date_trunc('hour', commit_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) FILTER (reason IS NULL AND op = 'I') AS inserts,
    count(*) FILTER (reason IS NULL AND op = 'U') AS updates,
    count(*) FILTER (reason IS NULL AND op = 'D') AS deletes,
    count(reason) AS rejected,
    sum(deliveries - 1)::BIGINT AS redeliveries
FROM judged JOIN (SELECT lsn, count(*) AS deliveries FROM change_feed GROUP BY lsn) USING (lsn)
WHERE lsn > 100000000000000
GROUP BY ALL
