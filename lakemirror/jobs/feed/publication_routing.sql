SELECT
    f.source_table, j.table_name AS destination_table, count(*) AS delivered_rows, count(DISTINCT f.lsn) AS changes,
    count(DISTINCT j.lsn) FILTER (j.lsn <= 100000000000000) AS before_snapshot,
    count(DISTINCT j.lsn) FILTER (j.lsn > 100000000000000 AND reason IS NULL) AS routed,
    count(DISTINCT j.lsn) FILTER (j.lsn > 100000000000000 AND reason IS NOT NULL) AS quarantined
FROM change_feed f LEFT JOIN judged j ON j.lsn = f.lsn
GROUP BY ALL
