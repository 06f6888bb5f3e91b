SELECT table_name, column_name, shared_value, count(*) AS row_count, min(row_key) AS first_key, max(row_key) AS last_key
FROM (
    SELECT table_name, row_key, 'name' AS column_name, name AS shared_value FROM live_categories
    UNION ALL SELECT table_name, row_key, 'email', email FROM live_customers
    UNION ALL SELECT table_name, row_key, 'sku', sku FROM live_products
)
GROUP BY ALL
HAVING row_count > 1
