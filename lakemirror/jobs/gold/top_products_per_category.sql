SELECT
    category,
    (row_number() OVER (PARTITION BY category ORDER BY revenue_cents DESC, product_id))::INTEGER AS revenue_rank,
    product_id, sku, orders, units, revenue_cents
FROM (
    SELECT
        c.name AS category, p.product_id, p.sku, count(DISTINCT o.order_id) AS orders,
        sum(i.quantity)::BIGINT AS units, sum(i.quantity * i.unit_price_cents)::BIGINT AS revenue_cents
    FROM live_items i
    JOIN live_orders o ON o.order_id = i.order_id AND o.status <> 'cancelled'
    JOIN live_products p ON p.product_id = i.product_id
    JOIN live_categories c ON c.category_id = p.category_id
    GROUP BY ALL
)
QUALIFY revenue_rank <= 5
