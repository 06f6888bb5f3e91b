WITH valid AS (SELECT * FROM checked_requests WHERE len(faults) = 0),
new_rows AS (
    SELECT
        'orders' AS table_name, request_id, 0 AS place, NULL::BIGINT AS product_id,
        coalesce(order_total_cents, 0)::BIGINT AS amount_cents, coalesce(status, 'pending') AS status
    FROM valid
    UNION ALL
    SELECT 'order_items', request_id, place, line.product_id, line.quantity::BIGINT * line.unit_price_cents, NULL
    FROM request_lines SEMI JOIN valid USING (request_id)
    UNION ALL
    SELECT 'payments', request_id, 0, NULL, payment.amount_cents, coalesce(payment.status, 'pending')
    FROM valid WHERE payment IS NOT NULL
),
keyed AS (
    SELECT *, coalesce(last_key, 0) + row_number() OVER (PARTITION BY table_name ORDER BY request_id, place) AS row_key
    FROM new_rows LEFT JOIN (SELECT table_name, max(row_key) AS last_key FROM versions GROUP BY ALL) USING (table_name)
)
SELECT r.table_name, r.row_key, r.request_id, o.row_key AS order_id, r.product_id, r.amount_cents, r.status
FROM keyed r JOIN keyed o ON o.table_name = 'orders' AND o.request_id = r.request_id
