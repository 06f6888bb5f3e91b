SELECT
    customer_id, count(*) AS naive_orders, sum(order_total_cents)::BIGINT AS naive_cents,
    count(*) FILTER (is_latest) AS true_orders,
    coalesce(sum(order_total_cents) FILTER (is_latest), 0)::BIGINT AS true_cents,
    naive_cents - true_cents AS drift_cents
FROM (SELECT *, version = max(version) OVER (PARTITION BY row_key) AS is_latest
    FROM versions WHERE table_name = 'orders')
WHERE NOT is_deleted AND status <> 'cancelled'
GROUP BY customer_id
