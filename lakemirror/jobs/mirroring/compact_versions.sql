WITH keys AS (
    SELECT table_name, count(*) AS n, arg_max(is_deleted, version) AS gone FROM versions GROUP BY table_name, row_key
)
SELECT
    table_name, coalesce(sum(n), 0)::BIGINT AS versions_before, coalesce(max(n), 0) AS longest_history,
    count(n) AS rows_after, count(*) FILTER (gone) AS tombstones_kept, versions_before - rows_after AS versions_dropped
FROM table_names LEFT JOIN keys USING (table_name)
GROUP BY table_name
