WITH attempts AS (
    SELECT
        *, CASE WHEN finished_at IS NULL THEN 'running' WHEN error_text = '' THEN 'ok' ELSE 'failed' END AS outcome,
        row_number() OVER (PARTITION BY flow_name, view_name ORDER BY started_at, refresh_id) AS n
    FROM view_refreshes
    WHERE database_name = 'gold'
),
successes AS (FROM attempts WHERE outcome = 'ok' QUALIFY n = max(n) OVER (PARTITION BY flow_name, view_name))
SELECT
    flow_name, view_name, arg_max(a.outcome, a.n) AS status, s.finished_at AS last_success_time,
    floor((epoch_us(s.finished_at) - epoch_us(s.started_at)) / 1000)::BIGINT AS last_ms, s.written_rows,
    count(*) FILTER (a.outcome = 'failed' AND a.n > coalesce(s.n, 0)) AS retry,
    coalesce(arg_max(substring(a.error_text, 1, 80), a.n) FILTER (a.outcome <> 'running'), '') AS exception,
    to_timestamp(floor(max(epoch_us(a.started_at)) / 10000000) * 10 + 10) AS next_refresh_time
FROM attempts a LEFT JOIN successes s USING (flow_name, view_name)
GROUP BY ALL
