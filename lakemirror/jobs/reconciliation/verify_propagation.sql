WITH mirror AS (FROM versions WHERE applied QUALIFY version = max(version) OVER (PARTITION BY table_name, row_key))
SELECT
    table_name, s.op, count(*) AS keys_checked,
    count(*) FILTER (s.is_deleted = m.is_deleted AND s.content IS NOT DISTINCT FROM m.content) AS propagated,
    count(m.version) - propagated AS stale, keys_checked - count(m.version) AS missing,
    propagated = keys_checked AS passed
FROM latest s LEFT JOIN mirror m USING (table_name, row_key)
WHERE s.version > 0
GROUP BY table_name, s.op
