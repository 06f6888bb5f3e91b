WITH written AS (
    SELECT *, version = 0 OR json_exists(doc, '$.description') AS has_column
    FROM versions WHERE table_name = 'products' AND NOT is_deleted
),
last_good AS (SELECT * FROM written WHERE has_column QUALIFY version = max(version) OVER (PARTITION BY row_key))
SELECT
    p.product_id, g.version AS last_good_version, g.description AS lost_description,
    min(w.version) AS blanked_version, arg_min(w.commit_ts, w.version) AS blanked_at,
    coalesce(
        json_type(p.doc, '$.product_description') = 'VARCHAR' AND (p.doc ->> 'product_description') = g.description,
        false
    ) AS same_under_new_name
FROM live_products p
JOIN last_good g ON g.row_key = p.row_key AND g.description <> ''
JOIN written w ON w.row_key = p.row_key AND w.version > g.version
GROUP BY ALL
