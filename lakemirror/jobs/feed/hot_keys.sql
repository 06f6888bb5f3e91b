SELECT table_name, row_key, count(*) AS changes_estimate,
    (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS table_changes
FROM accepted
GROUP BY table_name, row_key
QUALIFY changes_estimate * 100 >= table_changes
