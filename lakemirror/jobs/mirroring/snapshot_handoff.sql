WITH keys AS (
    SELECT table_name, min(version) = 0 AS in_snapshot, max(version) > 0 AS streamed,
        NOT arg_max(is_deleted, version) AS is_live
    FROM versions GROUP BY table_name, row_key
)
SELECT
    table_name,
    count(*) FILTER (in_snapshot) AS snapshot_rows,
    (SELECT count(*) FROM sound s WHERE s.table_name = t.table_name AND NOT counts) AS skipped_changes,
    (SELECT count(*) FROM sound s WHERE s.table_name = t.table_name AND counts) AS streamed_changes,
    count(*) FILTER (is_live AND NOT in_snapshot) AS keys_added,
    count(*) FILTER (in_snapshot AND NOT is_live) AS keys_removed,
    count(*) FILTER (in_snapshot AND is_live AND streamed) AS keys_rewritten,
    count(*) FILTER (is_live) AS live_rows
FROM table_names t LEFT JOIN keys USING (table_name)
GROUP BY t.table_name
