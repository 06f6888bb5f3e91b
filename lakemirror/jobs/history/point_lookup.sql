SELECT lookup, row_key AS order_id, version, is_deleted, customer_id, status, order_total_cents
FROM (
    SELECT 'key' AS lookup, * FROM latest WHERE row_key = 1
    UNION ALL
    SELECT 'value', * FROM live WHERE customer_id = 2
)
WHERE table_name = 'orders'
