SELECT
    order_id, product_id, quantity, unit_price_cents,
    count(*) FILTER (state = 'source') AS source_copies, count(*) FILTER (state = 'lagging') AS mirror_copies,
    if(source_copies > mirror_copies, 'source', 'mirror') AS side, abs(source_copies - mirror_copies) AS surplus
FROM states
WHERE table_name = 'order_items'
GROUP BY order_id, product_id, quantity, unit_price_cents
HAVING surplus > 0
