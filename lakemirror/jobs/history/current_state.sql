SELECT order_id, customer_id, status, order_total_cents, created_at, updated_at, version FROM live_orders
