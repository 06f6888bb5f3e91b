SELECT
    order_id, customer_id, 'cancelled' AS status, order_total_cents, created_at,
    TIMESTAMPTZ '2026-04-13 00:00:00Z' AS updated_at, version AS replaced_version
FROM live_orders o
WHERE o.status = 'pending'
    AND created_at < TIMESTAMPTZ '2026-03-30 00:00:00Z'
    AND order_id IN (SELECT order_id FROM live_items)
