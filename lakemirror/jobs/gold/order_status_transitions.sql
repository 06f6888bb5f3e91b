SELECT
    day, from_status, to_status,
    count(*) AS transitions, count(DISTINCT row_key) AS orders, sum(cents)::BIGINT AS total_cents
FROM (
    SELECT
        row_key, version, (commit_ts AT TIME ZONE 'UTC')::DATE AS day,
        lag(status) OVER history AS from_status, status AS to_status,
        if(is_deleted, lag(order_total_cents) OVER history, order_total_cents) AS cents
    FROM versions
    WHERE table_name = 'orders'
    WINDOW history AS (PARTITION BY row_key ORDER BY version)
)
WHERE version > 0 AND from_status IS DISTINCT FROM to_status
GROUP BY ALL
