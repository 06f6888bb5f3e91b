-- From the raw feed to live rows and gold, step by step. Every job's SQL may use these names.
WITH source_columns (table_name, position, column_name, kind, required) AS (
    VALUES
        ('categories', 0, 'category_id', 'key', true),
        ('categories', 1, 'name', 'text', true),
        ('categories', 2, 'created_at', 'time', true),
        ('customers', 0, 'customer_id', 'key', true),
        ('customers', 1, 'email', 'text', true),
        ('customers', 2, 'first_name', 'text', true),
        ('customers', 3, 'last_name', 'text', true),
        ('customers', 4, 'country', 'text', true),
        ('customers', 5, 'created_at', 'time', true),
        ('customers', 6, 'updated_at', 'time', true),
        ('products', 0, 'product_id', 'key', true),
        ('products', 1, 'sku', 'text', true),
        ('products', 2, 'name', 'text', true),
        ('products', 3, 'category_id', 'bigint', true),
        ('products', 4, 'price_cents', 'int', true),
        ('products', 5, 'description', 'text', false),
        ('products', 6, 'created_at', 'time', true),
        ('products', 7, 'updated_at', 'time', true),
        ('orders', 0, 'order_id', 'key', true),
        ('orders', 1, 'customer_id', 'bigint', true),
        ('orders', 2, 'status', 'text', true),
        ('orders', 3, 'order_total_cents', 'int', true),
        ('orders', 4, 'created_at', 'time', true),
        ('orders', 5, 'updated_at', 'time', true),
        ('order_items', 0, 'order_item_id', 'key', true),
        ('order_items', 1, 'order_id', 'bigint', true),
        ('order_items', 2, 'product_id', 'bigint', true),
        ('order_items', 3, 'quantity', 'int', true),
        ('order_items', 4, 'unit_price_cents', 'int', true),
        ('order_items', 5, 'created_at', 'time', true),
        ('payments', 0, 'payment_id', 'key', true),
        ('payments', 1, 'order_id', 'bigint', true),
        ('payments', 2, 'amount_cents', 'int', true),
        ('payments', 3, 'method', 'text', true),
        ('payments', 4, 'status', 'text', true),
        ('payments', 5, 'processed_at', 'time', false)
),
table_names AS (SELECT DISTINCT table_name FROM source_columns),
changes AS (SELECT DISTINCT * FROM change_feed),
published AS (
    SELECT *, CASE WHEN op IN ('I', 'U') AND try(json_type(payload)) = 'OBJECT' THEN payload END AS doc
    FROM changes JOIN table_names ON source_table = 'public.' || table_name
),
unfit_columns AS (
    SELECT lsn, arg_min(column_name, position) AS column_name
    FROM (
        SELECT *, json_type(doc, '$.' || column_name) AS type, json_extract_string(doc, '$.' || column_name) AS text
        FROM published JOIN source_columns USING (table_name)
        WHERE required AND kind <> 'key'
    )
    WHERE CASE kind
        WHEN 'text' THEN type = 'VARCHAR'
        WHEN 'int' THEN type IN ('BIGINT', 'UBIGINT') AND try_cast(text AS INTEGER) IS NOT NULL
        WHEN 'bigint' THEN type IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN 'time' THEN regexp_full_match(text, '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)')
            AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL
    END IS NOT TRUE
    GROUP BY lsn
),
judged AS (
    SELECT *, CASE
        WHEN op NOT IN ('I', 'U', 'D') THEN 'unknown_op'
        WHEN row_key IS NULL THEN 'missing_key'
        WHEN op = 'D' THEN NULL
        WHEN doc IS NULL THEN 'bad_payload'
        WHEN column_name IS NOT NULL THEN 'bad_column'
    END AS reason
    FROM published LEFT JOIN unfit_columns USING (lsn)
),
finished_batches AS (SELECT * FROM sync_batches WHERE end_time IS NOT NULL),
confirmed AS (SELECT flow_name, max(end_lsn) AS confirmed_lsn FROM finished_batches GROUP BY flow_name),
sound AS (
    SELECT *, lsn > 100000000000000 AS counts, lsn <= coalesce(confirmed_lsn, 100000000000000) AS applied
    FROM judged LEFT JOIN confirmed USING (flow_name)
    WHERE reason IS NULL
),
accepted AS (SELECT * FROM sound WHERE counts),
synced AS (
    SELECT c.*, b.batch_id, b.end_time, floor((epoch_us(b.end_time) - epoch_us(c.commit_ts)) / 1000)::BIGINT AS lag_ms
    FROM accepted c ASOF LEFT JOIN (
        SELECT * FROM finished_batches QUALIFY row_number() OVER (PARTITION BY flow_name, end_lsn ORDER BY batch_id) = 1
    ) b ON c.flow_name = b.flow_name AND c.lsn <= b.end_lsn
),

-- The rows of all six tables share one set of columns, each table using its own.
snapshot_rows AS (
    SELECT 'categories' AS table_name, category_id AS row_key, * EXCLUDE (category_id) FROM shop_categories
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, customer_id AS row_key, * EXCLUDE (customer_id) FROM shop_customers
    UNION ALL BY NAME
    SELECT 'products' AS table_name, product_id AS row_key, * EXCLUDE (product_id) FROM shop_products
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, order_id AS row_key, * EXCLUDE (order_id) FROM shop_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, order_item_id AS row_key, * EXCLUDE (order_item_id) FROM shop_order_items
    UNION ALL BY NAME
    SELECT 'payments' AS table_name, payment_id AS row_key, * EXCLUDE (payment_id) FROM shop_payments
),
change_rows AS (
    SELECT
        table_name, row_key, lsn AS version, op, op = 'D' AS is_deleted, txn_id, commit_ts, counts, applied, doc,
        doc ->> 'name' AS name,
        doc ->> 'email' AS email,
        doc ->> 'first_name' AS first_name,
        doc ->> 'last_name' AS last_name,
        doc ->> 'country' AS country,
        doc ->> 'sku' AS sku,
        doc ->> 'status' AS status,
        doc ->> 'method' AS method,
        CASE
            WHEN json_type(doc, '$.description') = 'VARCHAR' THEN doc ->> 'description'
            WHEN table_name = 'products' AND NOT json_exists(doc, '$.description') THEN ''
        END AS description,
        try_cast(doc ->> 'category_id' AS BIGINT) AS category_id,
        try_cast(doc ->> 'customer_id' AS BIGINT) AS customer_id,
        try_cast(doc ->> 'product_id' AS BIGINT) AS product_id,
        try_cast(doc ->> 'order_id' AS BIGINT) AS order_id,
        try_cast(doc ->> 'price_cents' AS BIGINT) AS price_cents,
        try_cast(doc ->> 'order_total_cents' AS BIGINT) AS order_total_cents,
        try_cast(doc ->> 'quantity' AS BIGINT) AS quantity,
        try_cast(doc ->> 'unit_price_cents' AS BIGINT) AS unit_price_cents,
        try_cast(doc ->> 'amount_cents' AS BIGINT) AS amount_cents,
        try_cast(doc ->> 'created_at' AS TIMESTAMPTZ) AS created_at,
        try_cast(doc ->> 'updated_at' AS TIMESTAMPTZ) AS updated_at,
        try_cast(regexp_extract(doc ->> 'processed_at', '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$') AS TIMESTAMPTZ)
            AS processed_at
    FROM sound
),
all_rows AS (
    SELECT *, struct_pack(
        name, email, first_name, last_name, country, sku, status, method, description, category_id, customer_id,
        product_id, order_id, price_cents, order_total_cents, quantity, unit_price_cents, amount_cents,
        created_at, updated_at, processed_at
    ) AS content
    FROM (
        SELECT * FROM change_rows
        UNION ALL BY NAME
        SELECT *, 0 AS version, false AS is_deleted, true AS counts, true AS applied FROM snapshot_rows
    )
),
versions AS (SELECT * FROM all_rows WHERE counts),
latest AS (SELECT * FROM versions QUALIFY version = max(version) OVER (PARTITION BY table_name, row_key)),
live AS (SELECT * FROM latest WHERE NOT is_deleted),
live_categories AS (SELECT * REPLACE (row_key AS category_id) FROM live WHERE table_name = 'categories'),
live_customers AS (SELECT * REPLACE (row_key AS customer_id) FROM live WHERE table_name = 'customers'),
live_products AS (SELECT * REPLACE (row_key AS product_id) FROM live WHERE table_name = 'products'),
live_orders AS (SELECT * REPLACE (row_key AS order_id) FROM live WHERE table_name = 'orders'),
live_items AS (SELECT *, row_key AS order_item_id FROM live WHERE table_name = 'order_items'),
live_payments AS (SELECT *, row_key AS payment_id FROM live WHERE table_name = 'payments'),

-- Order requests, each once, with their faults.
requests AS (SELECT DISTINCT ON (request_id) * FROM order_requests),
request_lines AS (
    SELECT request_id, unnest(order_lines) AS line, generate_subscripts(order_lines, 1) AS place FROM requests
),
checked_requests AS (
    SELECT *, [fault FOR fault IN [
        CASE WHEN NOT EXISTS (FROM live_customers c WHERE c.customer_id = r.customer_id) THEN 'customer' END,
        CASE WHEN request_id IN (
            SELECT request_id FROM request_lines WHERE (line.quantity > 0 AND line.unit_price_cents >= 0) IS NOT TRUE
        ) THEN 'line' END,
        CASE WHEN payment IS NOT NULL AND (
            payment.amount_cents >= 0
            AND payment.method IN ('card', 'paypal', 'bank_transfer')
            AND (payment.status IS NULL OR payment.status IN ('pending', 'succeeded', 'failed', 'refunded'))
        ) IS NOT TRUE THEN 'payment' END,
        CASE WHEN request_id IN (
            SELECT request_id FROM request_lines ANTI JOIN live_products p ON p.product_id = line.product_id
        ) THEN 'product' END,
        CASE WHEN status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled') THEN 'status' END
    ] IF fault IS NOT NULL] AS faults
    FROM requests r
),

-- The live rows, and gold over them, in each state of the data that some job looks at.
states AS (
    SELECT * FROM (
        SELECT 'source' AS state, * FROM versions
        UNION ALL SELECT 'lagging', * FROM versions WHERE applied
        UNION ALL SELECT 'snapshot', * FROM versions WHERE version = 0
        UNION ALL SELECT 'april_11', * FROM versions WHERE version = 0 OR commit_ts < TIMESTAMPTZ '2026-04-11 00:00:00Z'
    )
    QUALIFY version = max(version) OVER (PARTITION BY state, table_name, row_key) AND NOT is_deleted
),
gold_orders AS (
    SELECT
        o.state, o.row_key AS order_id, o.customer_id,
        coalesce(c.email, '') AS customer_email, coalesce(c.country, '') AS customer_country,
        o.status, o.order_total_cents,
        coalesce(i.item_count, 0) AS item_count, coalesce(i.units, 0)::BIGINT AS units,
        coalesce(i.cents, 0)::BIGINT AS items_total_cents, coalesce(p.cents, 0)::BIGINT AS paid_cents,
        o.created_at, o.updated_at
    FROM states o
    LEFT JOIN states c ON c.state = o.state AND c.table_name = 'customers' AND c.row_key = o.customer_id
    LEFT JOIN (
        SELECT state, order_id, count(*) AS item_count, sum(quantity) AS units,
            sum(quantity * unit_price_cents) AS cents
        FROM states WHERE table_name = 'order_items' GROUP BY ALL
    ) i ON i.state = o.state AND i.order_id = o.row_key
    LEFT JOIN (
        SELECT state, order_id, sum(amount_cents) AS cents
        FROM states WHERE table_name = 'payments' AND status = 'succeeded' GROUP BY ALL
    ) p ON p.state = o.state AND p.order_id = o.row_key
    WHERE o.table_name = 'orders'
),
gold_customers AS (
    SELECT
        c.state, c.row_key AS customer_id, c.email, c.country, count(o.row_key) AS orders,
        coalesce(sum(o.order_total_cents), 0)::BIGINT AS lifetime_value_cents,
        coalesce(sum(o.order_total_cents) // nullif(count(o.row_key), 0), 0)::BIGINT AS avg_order_value_cents,
        min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at
    FROM states c
    LEFT JOIN states o
        ON o.state = c.state AND o.table_name = 'orders' AND o.customer_id = c.row_key AND o.status <> 'cancelled'
    WHERE c.table_name = 'customers'
    GROUP BY c.state, c.row_key, c.email, c.country
),
gold_revenue AS (
    SELECT
        i.state, (o.created_at AT TIME ZONE 'UTC')::DATE AS day, c.name AS category,
        count(DISTINCT o.row_key) AS orders, sum(i.quantity)::BIGINT AS units,
        sum(i.quantity * i.unit_price_cents)::BIGINT AS revenue_cents
    FROM states i
    JOIN states o ON o.state = i.state AND o.table_name = 'orders' AND o.row_key = i.order_id
    JOIN states p ON p.state = i.state AND p.table_name = 'products' AND p.row_key = i.product_id
    JOIN states c ON c.state = i.state AND c.table_name = 'categories' AND c.row_key = p.category_id
    WHERE i.table_name = 'order_items' AND o.status <> 'cancelled'
    GROUP BY ALL
),

-- Every gold row by its key, with the amount that reports sum up and the columns that are compared.
gold_rows AS (
    SELECT state, 'orders_enriched' AS view_name, order_id::VARCHAR AS view_key, paid_cents AS cents, [
        order_id::VARCHAR, customer_email, customer_country, status, order_total_cents::VARCHAR,
        item_count::VARCHAR, units::VARCHAR, items_total_cents::VARCHAR, paid_cents::VARCHAR
    ] AS fields
    FROM gold_orders
    UNION ALL
    SELECT state, 'customer_ltv', customer_id::VARCHAR, lifetime_value_cents, [
        customer_id::VARCHAR, email, country, orders::VARCHAR, lifetime_value_cents::VARCHAR,
        avg_order_value_cents::VARCHAR
    ]
    FROM gold_customers
    UNION ALL
    SELECT state, 'daily_revenue_by_category', day || '|' || category, revenue_cents, [
        day::VARCHAR, category, orders::VARCHAR, units::VARCHAR, revenue_cents::VARCHAR
    ]
    FROM gold_revenue
),
view_names (view_name) AS (VALUES ('orders_enriched'), ('customer_ltv'), ('daily_revenue_by_category'))
