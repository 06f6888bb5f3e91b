SELECT c.table_name, c.row_key, c.column_name, c.parent_key, if(p.is_deleted, 'deleted', 'unknown') AS parent_state
FROM (
    SELECT table_name, row_key, 'category_id' AS column_name, category_id AS parent_key, 'categories' AS parent
    FROM live_products
    UNION ALL SELECT table_name, row_key, 'customer_id', customer_id, 'customers' FROM live_orders
    UNION ALL SELECT table_name, row_key, 'order_id', order_id, 'orders' FROM live_items
    UNION ALL SELECT table_name, row_key, 'product_id', product_id, 'products' FROM live_items
    UNION ALL SELECT table_name, row_key, 'order_id', order_id, 'orders' FROM live_payments
) c
LEFT JOIN latest p ON p.table_name = c.parent AND p.row_key = c.parent_key
WHERE coalesce(p.is_deleted, true)
