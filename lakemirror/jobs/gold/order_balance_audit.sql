SELECT
    order_id, status, order_total_cents, items_total_cents, paid_cents,
    order_total_cents - items_total_cents AS items_gap_cents,
    paid_cents - CASE WHEN status IN ('pending', 'cancelled') THEN 0 ELSE order_total_cents END AS payment_gap_cents
FROM gold_orders
WHERE state = 'source' AND (items_gap_cents <> 0 OR payment_gap_cents <> 0)
