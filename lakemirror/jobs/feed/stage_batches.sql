SELECT
    (commit_ts AT TIME ZONE 'UTC')::DATE AS batch_day, table_name, count(*) AS changes,
    min(lsn) AS first_lsn, max(lsn) AS last_lsn, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM accepted
GROUP BY ALL
