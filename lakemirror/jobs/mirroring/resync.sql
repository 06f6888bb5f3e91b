WITH leftovers AS (
    SELECT * FROM all_rows WHERE NOT counts
    QUALIFY version = max(version) OVER (PARTITION BY table_name, row_key) AND NOT is_deleted
),
pairs AS (
    SELECT table_name, o.version AS was, n.version AS now, o.content IS DISTINCT FROM n.content AS differs
    FROM leftovers o FULL JOIN live n USING (table_name, row_key)
)
SELECT
    table_name, count(was) AS old_rows, count(now) AS new_rows,
    count(now) FILTER (was IS NULL) AS added, count(was) FILTER (now IS NULL) AS removed,
    count(was + now) FILTER (differs) AS changed
FROM table_names LEFT JOIN pairs USING (table_name)
GROUP BY table_name
