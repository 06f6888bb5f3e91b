WITH waits AS (
    SELECT
        flow_name, batch_id, min(commit_ts) AS waiting_since,
        coalesce(end_time, (SELECT max(commit_ts) FROM change_feed)) AS waited_until, count(*) AS changes
    FROM synced
    GROUP BY flow_name, batch_id, end_time
)
SELECT w.*, count(log_id) AS errors_logged, count(log_id) = 0 AS silent
FROM waits w
LEFT JOIN flow_log l
    ON l.flow_name = w.flow_name AND error_type != 'info' AND error_timestamp BETWEEN waiting_since AND waited_until
WHERE epoch_us(waited_until) - epoch_us(waiting_since) > 60000000
GROUP BY ALL
