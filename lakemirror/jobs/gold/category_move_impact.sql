WITH placements AS (
    SELECT DISTINCT
        row_key, coalesce(epoch_us(commit_ts), -9000000000000000000) AS since,
        arg_max(category_id, version) OVER (PARTITION BY row_key ORDER BY commit_ts NULLS FIRST) AS category_id
    FROM versions
    WHERE table_name = 'products' AND NOT is_deleted
)
SELECT
    s.category_id AS sold_category_id, p.category_id AS current_category_id, count(*) AS item_count,
    count(DISTINCT p.product_id) AS products, sum(i.quantity * i.unit_price_cents)::BIGINT AS revenue_cents
FROM live_items i
ASOF LEFT JOIN placements s ON i.product_id = s.row_key AND epoch_us(i.created_at) >= s.since
JOIN live_orders o ON o.order_id = i.order_id AND o.status <> 'cancelled'
JOIN live_products p ON p.product_id = i.product_id
GROUP BY ALL
