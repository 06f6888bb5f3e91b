SELECT batch_id, flow_name, rows_in_batch,
    floor((epoch_us(end_time) - epoch_us(start_time)) / 1000)::BIGINT AS actual_ms
FROM finished_batches
WHERE start_time >= TIMESTAMPTZ '2026-04-01 00:00:00Z'
