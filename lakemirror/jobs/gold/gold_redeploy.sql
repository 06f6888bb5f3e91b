SELECT v.view_name, 'ok' AS status, count(cents) AS written_rows, coalesce(sum(cents), 0)::BIGINT AS total_cents
FROM view_names v LEFT JOIN gold_rows g ON g.view_name = v.view_name AND state = 'source'
GROUP BY v.view_name
