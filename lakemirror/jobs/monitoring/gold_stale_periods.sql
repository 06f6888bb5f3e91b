WITH attempts AS (
    SELECT *, count(*) FILTER (error_text = '') OVER history AS run, row_number() OVER history AS n
    FROM view_refreshes
    WHERE database_name = 'gold' AND finished_at IS NOT NULL
    WINDOW history AS (PARTITION BY flow_name, view_name ORDER BY started_at, refresh_id)
),
runs AS (
    SELECT
        flow_name, view_name, run,
        arg_min(refresh_id, n) AS first_refresh_id, arg_min(finished_at, n) AS failed_since, count(*) AS failures
    FROM attempts WHERE error_text <> '' GROUP BY ALL
),
successes AS (FROM attempts WHERE error_text = '')
SELECT
    r.* EXCLUDE (run), b.finished_at AS last_good_at, a.finished_at AS recovered_at,
    floor((epoch_us(a.finished_at) - epoch_us(failed_since)) / 1000)::BIGINT AS stale_ms
FROM runs r
LEFT JOIN successes b ON b.flow_name = r.flow_name AND b.view_name = r.view_name AND b.run = r.run
LEFT JOIN successes a ON a.flow_name = r.flow_name AND a.view_name = r.view_name AND a.run = r.run + 1
