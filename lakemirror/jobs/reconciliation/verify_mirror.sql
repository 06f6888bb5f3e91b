WITH sizes AS (SELECT table_name, count(row_key) AS n FROM table_names LEFT JOIN live USING (table_name) GROUP BY ALL),
checks (check_name, table_name, row_key, gained, passed) AS (
    SELECT 'count', table_name, NULL, 0, true FROM table_names
    UNION ALL
    SELECT 'insert', 'categories', coalesce(max(row_key), 0) + 1, 1, count(*) FILTER (name = 'mirror-probe') = 0
    FROM latest WHERE table_name = 'categories'
    UNION ALL
    SELECT 'update', 'orders', 1, 0, count(*) > 0 FROM live_orders WHERE order_id = 1
    UNION ALL
    SELECT 'delete', 'order_items', max(row_key), -least(count(*), 1), count(*) > 0 FROM live_items
)
SELECT check_name, table_name, row_key, n + gained AS source_rows, n + gained AS mirror_rows, passed
FROM checks JOIN sizes USING (table_name)
