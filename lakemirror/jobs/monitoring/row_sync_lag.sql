SELECT lsn, flow_name, table_name, row_key, batch_id, end_time AS synced_at, lag_ms FROM synced
