SELECT row_key AS payment_id, version, is_deleted, order_id, amount_cents, method, status, processed_at
FROM latest
WHERE table_name = 'payments' AND version > 0
