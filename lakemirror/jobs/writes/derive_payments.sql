SELECT
    order_id, order_total_cents AS amount_cents,
    CASE (order_id % 3 + 3) % 3 WHEN 0 THEN 'card' WHEN 1 THEN 'paypal' ELSE 'bank_transfer' END AS method,
    CASE WHEN o.status = 'cancelled' THEN 'refunded' WHEN o.status = 'pending' THEN 'pending' ELSE 'succeeded' END
        AS status,
    CASE WHEN o.status <> 'pending' THEN created_at + INTERVAL 300 SECONDS END AS processed_at,
    order_total_cents >= 0 AS insertable
FROM live_orders o
