SELECT order_id, customer_id, customer_country, status, item_count, items_total_cents, paid_cents
FROM gold_orders
WHERE state = 'source'
