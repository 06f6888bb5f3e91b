SELECT table_name, row_key, 'price_cents' AS column_name, price_cents::VARCHAR AS bad_value
FROM live_products WHERE price_cents < 0
UNION ALL
SELECT table_name, row_key, 'status', status
FROM live_orders WHERE status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')
UNION ALL
SELECT table_name, row_key, 'quantity', quantity::VARCHAR FROM live_items WHERE quantity < 1
UNION ALL
SELECT table_name, row_key, 'unit_price_cents', unit_price_cents::VARCHAR FROM live_items WHERE unit_price_cents < 0
UNION ALL
SELECT table_name, row_key, 'amount_cents', amount_cents::VARCHAR FROM live_payments WHERE amount_cents < 0
UNION ALL
SELECT table_name, row_key, 'method', method FROM live_payments WHERE method NOT IN ('card', 'paypal', 'bank_transfer')
UNION ALL
SELECT table_name, row_key, 'status', status
FROM live_payments WHERE status NOT IN ('pending', 'succeeded', 'failed', 'refunded')
