SELECT
    table_name, count(row_key) AS row_count, min(row_key) AS min_key, max(row_key) AS max_key,
    count(row_key) FILTER (
        table_name = 'products' AND description IS NULL OR table_name = 'payments' AND processed_at IS NULL
    ) AS null_values,
    (SELECT list(column_name ORDER BY position) FROM source_columns c WHERE c.table_name = t.table_name)
        AS source_columns
FROM table_names t LEFT JOIN snapshot_rows USING (table_name)
GROUP BY t.table_name
