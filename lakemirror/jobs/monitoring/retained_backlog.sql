WITH flows AS (
    SELECT flow_name, coalesce(confirmed_lsn, 100000000000000) AS confirmed_lsn
    FROM (
        SELECT flow_name FROM change_feed UNION SELECT flow_name FROM sync_batches
        UNION SELECT flow_name FROM slot_samples
    ) LEFT JOIN confirmed USING (flow_name)
),
samples AS (FROM slot_samples QUALIFY rank() OVER (PARTITION BY flow_name ORDER BY updated_at DESC, sample_id DESC) = 1)
SELECT
    f.flow_name, f.confirmed_lsn, count(lsn) AS backlog_rows,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS backlog_bytes,
    min(commit_ts) AS oldest_commit_ts, s.slot_size, s.wal_status, s.updated_at AS sampled_at
FROM flows f
LEFT JOIN changes c ON c.flow_name = f.flow_name AND c.lsn > f.confirmed_lsn
LEFT JOIN samples s ON s.flow_name = f.flow_name
GROUP BY ALL
