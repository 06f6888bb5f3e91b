SELECT
    view_name, count(*) AS refreshes,
    CASE WHEN count(DISTINCT written_rows) > 1 THEN regr_intercept(ms, written_rows) END AS base_ms,
    CASE WHEN count(DISTINCT written_rows) > 1 THEN regr_slope(ms, written_rows) END AS ms_per_row,
    CASE WHEN ms_per_row > 0 THEN (10000 - base_ms) / ms_per_row END AS rows_at_interval
FROM (SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1000 AS ms FROM view_refreshes)
WHERE database_name = 'gold' AND error_text = '' AND ms IS NOT NULL AND written_rows IS NOT NULL
GROUP BY view_name
