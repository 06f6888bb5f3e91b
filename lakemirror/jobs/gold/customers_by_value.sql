SELECT
    customer_id, email, lifetime_value_cents,
    row_number() OVER ranking AS value_rank, (sum(lifetime_value_cents) OVER ranking)::BIGINT AS running_cents
FROM gold_customers
WHERE state = 'source'
WINDOW ranking AS (ORDER BY lifetime_value_cents DESC, customer_id)
