WITH keys AS (
    SELECT row_key, s.version AS in_source, m.version AS in_mirror, s.content IS DISTINCT FROM m.content AS differs
    FROM (FROM states WHERE table_name = 'orders' AND state = 'source') s
    FULL JOIN (FROM states WHERE table_name = 'orders' AND state = 'lagging') m USING (row_key)
)
SELECT
    round_no, row_key - (row_key % width + width) % width AS range_start,
    count(in_source) AS source_rows, count(in_mirror) AS mirror_rows
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS round_no, unnest([4294967296, 16777216, 65536, 256, 1]) AS width FROM keys)
GROUP BY round_no, range_start
HAVING bool_or(differs)
