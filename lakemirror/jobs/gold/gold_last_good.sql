SELECT
    attempt, succeeded, retry::BIGINT AS retry,
    count(day) AS served_rows, coalesce(sum(revenue_cents), 0)::BIGINT AS served_revenue_cents
FROM (
    VALUES (1, true, 0, 'snapshot'), (2, false, 1, 'snapshot'), (3, false, 2, 'snapshot'), (4, true, 0, 'source')
) attempts (attempt, succeeded, retry, state)
LEFT JOIN gold_revenue USING (state)
GROUP BY ALL
