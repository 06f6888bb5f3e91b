WITH items AS (
    SELECT *, date_trunc('week', commit_ts AT TIME ZONE 'UTC')::DATE AS week
    FROM versions WHERE table_name = 'order_items'
),
batches AS (
    SELECT week AS batch_week, count(*) AS loaded_rows, count(*) FILTER (is_deleted) AS tombstones
    FROM items WHERE version > 0 GROUP BY week
),
keys AS (
    SELECT batch_week, loaded_rows, tombstones, row_key, count(*) AS n, arg_max(is_deleted, version) AS gone
    FROM batches JOIN items ON version = 0 OR week <= batch_week
    GROUP BY ALL
)
SELECT batch_week, loaded_rows, tombstones, sum(n)::BIGINT AS stored_versions, count(*) FILTER (NOT gone) AS live_rows
FROM keys
GROUP BY ALL
