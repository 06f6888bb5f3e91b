SELECT product_id, sku, description, coalesce(NOT json_exists(doc, '$.description'), false) AS column_missing, version
FROM live_products
