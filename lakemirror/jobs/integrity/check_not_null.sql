SELECT
    lsn, column_name, table_name, row_key,
    CASE
        WHEN kind = 'key' THEN CASE WHEN row_key IS NULL THEN 'null' END
        WHEN NOT json_exists(doc, '$.' || column_name) THEN 'absent'
        WHEN json_type(doc, '$.' || column_name) = 'NULL' THEN 'null'
    END AS problem
FROM published JOIN source_columns USING (table_name)
WHERE lsn > 100000000000000 AND doc IS NOT NULL AND required AND problem IS NOT NULL
