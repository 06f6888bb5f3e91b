SELECT
    version AS lsn, table_name, row_key,
    CASE
        WHEN op = 'I' AND existed THEN 'insert_on_live'
        WHEN op = 'U' AND NOT existed THEN 'update_on_missing'
        WHEN op = 'D' AND NOT existed THEN 'delete_on_missing'
    END AS fault,
    previous_version
FROM (
    SELECT *, lag(version) OVER history AS previous_version, NOT lag(is_deleted, 1, true) OVER history AS existed
    FROM versions
    WINDOW history AS (PARTITION BY table_name, row_key ORDER BY version)
)
WHERE fault IS NOT NULL
