SELECT
    batch_id, flow_name, rows_in_batch, start_time,
    floor((epoch_us(end_time) - epoch_us(start_time)) / 1000)::BIGINT AS duration_ms
FROM sync_batches
QUALIFY rank() OVER (ORDER BY batch_id DESC) <= 5
