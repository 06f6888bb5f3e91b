-- Money received per payment method and the UTC day on which its order was placed.
-- key: day, method
WITH per_order AS (
    -- Summing first keeps an order with very many payments from overloading the join.
    SELECT order_id, method, count(*) AS payments, sum(amount_cents) AS paid_cents
    FROM {payments}
    WHERE status = 'succeeded'
    GROUP BY order_id, method
)
SELECT
    date_from_unix_date(int(floor(unix_seconds(created_at) / 86400))) AS day,
    method,
    sum(payments) AS payments,
    count(*) AS orders,
    sum(paid_cents) AS paid_cents
FROM per_order JOIN {orders} USING (order_id)
GROUP BY day, method
