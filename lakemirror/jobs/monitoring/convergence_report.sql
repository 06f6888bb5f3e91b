WITH refreshes AS (
    FROM view_refreshes
    WHERE database_name = 'gold' AND finished_at IS NOT NULL AND error_text = ''
    QUALIFY refresh_id = min(refresh_id) OVER (PARTITION BY flow_name, view_name, started_at)
),
delays AS (
    SELECT c.flow_name, c.view_name, floor((epoch_us(finished_at) - epoch_us(commit_ts)) / 1000)::BIGINT AS delay_ms
    FROM (SELECT *, unnest((SELECT list(view_name) FROM view_names)) AS view_name FROM synced) c
    ASOF LEFT JOIN refreshes r ON c.flow_name = r.flow_name AND c.view_name = r.view_name AND c.end_time <= r.started_at
)
SELECT
    flow_name, view_name, count(*) AS changes,
    count(*) FILTER (delay_ms <= 90000) AS on_time, count(*) FILTER (delay_ms > 90000) AS late,
    count(*) - count(delay_ms) AS not_reached, max(delay_ms) AS max_delay_ms
FROM delays
GROUP BY flow_name, view_name
