SELECT version AS lsn, txn_id, commit_ts, op, row_key AS payment_id, order_id, amount_cents, method, status,
    processed_at
FROM versions
WHERE table_name = 'payments' AND version > 0
