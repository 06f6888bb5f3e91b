SELECT
    flow_name, latest_lsn_at_source, coalesce(confirmed_lsn, 100000000000000) AS latest_lsn_at_target,
    latest_lsn_at_source - latest_lsn_at_target AS lsn_lag
FROM (SELECT flow_name FROM change_feed UNION SELECT flow_name FROM sync_batches)
LEFT JOIN (SELECT flow_name, max(lsn) AS latest_lsn_at_source FROM change_feed GROUP BY ALL) USING (flow_name)
LEFT JOIN confirmed USING (flow_name)
