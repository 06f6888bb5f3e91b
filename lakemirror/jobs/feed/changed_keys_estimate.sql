SELECT table_name, (commit_ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS changes FROM accepted GROUP BY ALL
