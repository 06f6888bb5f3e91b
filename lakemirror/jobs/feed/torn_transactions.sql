SELECT
    txn_id, min(lsn) AS first_lsn, max(commit_ts) AS commit_ts,
    count(*) - count(reason) AS accepted_changes, count(reason) AS rejected_changes,
    list_sort(list(DISTINCT table_name) FILTER (reason IS NULL)) AS accepted_tables,
    list_sort(list(DISTINCT table_name) FILTER (reason IS NOT NULL)) AS rejected_tables
FROM judged
WHERE lsn > 100000000000000
GROUP BY txn_id
HAVING accepted_changes > 0 AND rejected_changes > 0
