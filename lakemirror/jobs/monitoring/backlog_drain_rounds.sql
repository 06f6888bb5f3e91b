WITH RECURSIVE queue AS MATERIALIZED (
    SELECT flow_name, count(*) AS size, max(lsn) AS lsn,
        row_number() OVER (PARTITION BY flow_name ORDER BY min(lsn)) AS n
    FROM accepted WHERE NOT applied GROUP BY flow_name, txn_id
),
taken AS (
    SELECT *, 1::BIGINT AS round_no, size AS filled FROM queue WHERE n = 1
    UNION ALL
    SELECT q.*, round_no + (filled + q.size > 25)::INTEGER, if(filled + q.size > 25, 0, filled) + q.size
    FROM taken t JOIN queue q ON q.flow_name = t.flow_name AND q.n = t.n + 1
)
SELECT
    flow_name, round_no, count(*) AS transactions, sum(size)::BIGINT AS changes, max(lsn) AS last_lsn,
    (sum(sum(size)) OVER (PARTITION BY flow_name ORDER BY round_no DESC) - sum(size))::BIGINT AS remaining
FROM taken
GROUP BY flow_name, round_no
