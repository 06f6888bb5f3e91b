SELECT
    (SELECT coalesce(max(row_key), 0) FROM versions WHERE table_name = 'orders')
        + row_number() OVER (ORDER BY request_id) AS order_id,
    request_id, customer_id, coalesce(status, 'pending') AS status,
    coalesce(order_total_cents, 0)::BIGINT AS order_total_cents,
    coalesce(created_at, submitted_at) AS created_at, submitted_at AS updated_at
FROM checked_requests
WHERE len(faults) = 0
