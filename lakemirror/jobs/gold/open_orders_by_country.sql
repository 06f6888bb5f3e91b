SELECT
    c.country, o.status, count(*) AS orders, count(DISTINCT o.customer_id) AS customers,
    sum(o.order_total_cents)::BIGINT AS total_cents, min(o.created_at) AS oldest_created_at
FROM live_orders o LEFT JOIN live_customers c ON c.customer_id = o.customer_id
WHERE o.status IN ('pending', 'paid', 'shipped')
GROUP BY ALL
