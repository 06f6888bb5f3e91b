SELECT order_item_id, order_id, quantity * unit_price_cents AS removed_cents, count(*) OVER basket - 1 AS items_left
FROM live_items
WINDOW basket AS (PARTITION BY order_id)
QUALIFY items_left > 0 AND order_item_id = max(order_item_id) OVER basket
