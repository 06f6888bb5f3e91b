SELECT table_name, (commit_ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS changes, max(lag_ms) AS max_ms
FROM synced
WHERE applied
GROUP BY ALL
