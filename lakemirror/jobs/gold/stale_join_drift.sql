SELECT
    o.order_id, o.customer_id, o.version AS order_version,
    coalesce(w.email, '') AS written_email, coalesce(w.country, '') AS written_country,
    coalesce(c.email, '') AS current_email, coalesce(c.country, '') AS current_country
FROM live_orders o
ASOF LEFT JOIN (FROM versions WHERE table_name = 'customers') w ON o.customer_id = w.row_key AND o.version >= w.version
LEFT JOIN live_customers c ON c.customer_id = o.customer_id
WHERE written_email <> current_email OR written_country <> current_country
