SELECT table_name, row_key, max(version) AS version, arg_max(is_deleted, version) AS is_deleted,
    count(*) AS version_count
FROM versions
GROUP BY table_name, row_key
