SELECT lsn, table_name, row_key, op = 'D' AS is_deleted FROM accepted
