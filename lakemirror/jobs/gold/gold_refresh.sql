SELECT
    customer_id,
    CASE WHEN o.orders IS NULL THEN 'added' WHEN n.orders IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.orders AS old_orders, n.orders AS new_orders,
    o.lifetime_value_cents AS old_value_cents, n.lifetime_value_cents AS new_value_cents
FROM (FROM gold_customers WHERE state = 'snapshot') o
FULL JOIN (FROM gold_customers WHERE state = 'source') n USING (customer_id)
WHERE old_orders IS DISTINCT FROM new_orders OR old_value_cents IS DISTINCT FROM new_value_cents
