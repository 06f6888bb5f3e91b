WITH known AS (
    SELECT *
    FROM (VALUES (DATE '2026-03-08'), (DATE '2026-03-22'), (DATE '2026-04-05')) cutoffs (as_of)
    JOIN versions ON version = 0 OR (commit_ts AT TIME ZONE 'UTC') < as_of
    QUALIFY version = max(version) OVER (PARTITION BY as_of, table_name, row_key) AND NOT is_deleted
)
SELECT
    c.as_of, c.row_key AS customer_id, c.country,
    count(o.row_key) AS orders, coalesce(sum(o.order_total_cents), 0)::BIGINT AS lifetime_value_cents
FROM known c
LEFT JOIN known o
    ON o.as_of = c.as_of AND o.table_name = 'orders' AND o.customer_id = c.row_key AND o.status <> 'cancelled'
WHERE c.table_name = 'customers'
GROUP BY c.as_of, c.row_key, c.country
