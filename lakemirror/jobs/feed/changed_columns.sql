SELECT table_name, column_name, count(*) AS updates, count(DISTINCT row_key) AS rows_touched, max(version) AS last_lsn
FROM (
    SELECT table_name, row_key, version, to_json(content) AS now, to_json(lag(content) OVER history) AS was
    FROM versions
    WINDOW history AS (PARTITION BY table_name, row_key ORDER BY version)
    QUALIFY op = 'U' AND NOT lag(is_deleted) OVER history
) JOIN source_columns USING (table_name)
WHERE kind <> 'key' AND (now ->> column_name) IS DISTINCT FROM (was ->> column_name)
GROUP BY table_name, column_name
