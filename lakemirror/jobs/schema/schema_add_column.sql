SELECT
    product_id, sku, price_cents,
    CASE WHEN json_type(doc, '$.weight_grams') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> 'weight_grams' AS BIGINT) END
        AS weight_grams,
    coalesce(json_exists(doc, '$.weight_grams'), false) AS carries_column,
    version
FROM live_products
