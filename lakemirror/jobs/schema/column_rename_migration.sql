SELECT
    product_id, sku,
    CASE
        WHEN version = 0 THEN description
        WHEN json_type(doc, '$.product_description') = 'VARCHAR' THEN doc ->> 'product_description'
        WHEN json_exists(doc, '$.product_description') THEN NULL
        WHEN json_exists(doc, '$.description') THEN description
    END AS product_description,
    version
FROM live_products
