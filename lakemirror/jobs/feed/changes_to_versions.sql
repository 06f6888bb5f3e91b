SELECT version, row_key AS order_item_id, is_deleted, order_id, product_id, quantity, unit_price_cents, created_at
FROM versions
WHERE table_name = 'order_items' AND version > 0
