SELECT row_key AS product_id, version, is_deleted, sku, name, category_id, price_cents, updated_at
FROM latest
WHERE table_name = 'products'
