SELECT
    table_name, row_key, version AS deleted_version, commit_ts AS deleted_at,
    (
        SELECT max(v.version) FROM versions v
        WHERE v.table_name = l.table_name AND v.row_key = l.row_key AND NOT v.is_deleted
    ) AS last_live_version
FROM latest l
WHERE is_deleted
