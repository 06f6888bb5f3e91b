SELECT
    (o.created_at AT TIME ZONE 'UTC')::DATE AS day,
    p.method,
    count(*) AS payments,
    count(DISTINCT o.order_id) AS orders,
    sum(p.amount_cents)::BIGINT AS paid_cents
FROM live_payments p JOIN live_orders o ON o.order_id = p.order_id
WHERE p.status = 'succeeded'
GROUP BY ALL
