SELECT
    table_name, count(*) FILTER (state = 'source') AS source_rows, count(*) FILTER (state = 'lagging') AS mirror_rows,
    source_rows - mirror_rows AS difference, if(difference = 0, 'OK', 'MISMATCH') AS verdict
FROM table_names LEFT JOIN states USING (table_name)
GROUP BY table_name
