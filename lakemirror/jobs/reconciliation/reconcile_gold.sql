SELECT
    view_name, view_key,
    CASE WHEN g.fields IS NULL THEN 'source_only' WHEN s.fields IS NULL THEN 'gold_only' ELSE 'different' END
        AS difference
FROM (FROM gold_rows WHERE state = 'source') s
FULL JOIN (FROM gold_rows WHERE state = 'lagging') g USING (view_name, view_key)
WHERE s.fields IS DISTINCT FROM g.fields
