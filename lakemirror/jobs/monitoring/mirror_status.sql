SELECT 'lag' AS section, flow_name AS subject, lsn_lag AS amount, NULL::TIMESTAMPTZ AS seen_at, NULL::VARCHAR AS detail
FROM ({replication_lag})
UNION ALL
SELECT 'batch', batch_id::VARCHAR, rows_in_batch, start_time, flow_name FROM ({recent_batches})
UNION ALL
SELECT 'table', table_name, total_count, last_updated_at, NULL FROM ({table_change_counts})
UNION ALL
SELECT 'error', log_id::VARCHAR, NULL, error_timestamp, message FROM ({recent_errors})
UNION ALL
SELECT 'refresh', flow_name || '/' || view_name, retry, last_success_time, exception FROM ({refresh_health})
UNION ALL
SELECT 'slot', slot_name, slot_size, updated_at, wal_status
FROM slot_samples
QUALIFY rank() OVER (ORDER BY updated_at DESC, sample_id DESC) = 1
