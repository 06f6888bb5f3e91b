SELECT
    flow_name,
    count(*) FILTER (early) AS rows_at_pause,
    max(lsn) FILTER (early) AS lsn_at_pause,
    count(*) FILTER (NOT early) AS backlog_rows,
    coalesce(sum(strlen(payload)) FILTER (NOT early), 0)::BIGINT AS backlog_bytes,
    count(*) AS rows_at_end,
    max(lsn) AS lsn_at_end
FROM (SELECT *, commit_ts < TIMESTAMPTZ '2026-03-22 00:00:00Z' AS early FROM accepted)
GROUP BY flow_name
