SELECT
    row_key AS product_id, version, row_number() OVER history AS version_no, is_deleted, category_id, price_cents,
    commit_ts AS valid_from, lead(commit_ts) OVER history AS valid_to,
    lead(version) OVER history IS NULL AND NOT is_deleted AS is_current
FROM versions
WHERE table_name = 'products'
WINDOW history AS (PARTITION BY row_key ORDER BY version)
