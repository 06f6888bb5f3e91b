SELECT
    customer_id, count(*) AS orders, sum(order_total_cents)::BIGINT AS lifetime_value_cents,
    lifetime_value_cents // count(*) AS avg_order_value_cents
FROM live_orders
WHERE status <> 'cancelled'
GROUP BY customer_id
