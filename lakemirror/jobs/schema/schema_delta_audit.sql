WITH written AS (SELECT table_name, lsn, commit_ts, json_keys(doc) AS names FROM accepted WHERE op <> 'D'),
carried AS (
    SELECT table_name, column_name, min(lsn) AS first_lsn, max(lsn) AS last_lsn, count(DISTINCT lsn) AS carried_by
    FROM (SELECT table_name, lsn, unnest(names) AS column_name FROM written)
    GROUP BY ALL
),
columns AS (SELECT * FROM carried FULL JOIN source_columns USING (table_name, column_name)),
deltas AS (
    SELECT table_name, column_name, 'added' AS delta, first_lsn AS lsn, carried_by FROM columns WHERE kind IS NULL
    UNION ALL
    SELECT table_name, column_name, 'dropped', min(lsn), coalesce(carried_by, 0)
    FROM columns JOIN written USING (table_name)
    WHERE kind IS DISTINCT FROM 'key' AND lsn > coalesce(last_lsn, 0)
    GROUP BY ALL
)
SELECT table_name, column_name, delta, lsn, commit_ts, carried_by FROM deltas JOIN written USING (table_name, lsn)
