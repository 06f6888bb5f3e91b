SELECT pass_no, object_name, current_rows, CASE WHEN pass_no = 1 THEN replaced_rows ELSE 0 END AS replaced_rows
FROM (
    SELECT
        table_name AS object_name,
        (SELECT count(*) FROM latest l WHERE l.table_name = t.table_name) AS current_rows,
        (SELECT count(*) FROM versions v WHERE v.table_name = t.table_name) AS replaced_rows
    FROM table_names t
    UNION ALL
    SELECT view_name, count(*) FILTER (state = 'source'), count(*) FILTER (state = 'snapshot')
    FROM view_names LEFT JOIN gold_rows USING (view_name)
    GROUP BY view_name
), (VALUES (1), (2), (3)) passes (pass_no)
