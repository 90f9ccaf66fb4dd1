-- Payments per order.
SELECT
    order_id,
    count(*) AS payment_count,
    sum(payment_value)::DECIMAL(22, 2) AS payment_value,
    max(payment_installments) AS max_installments,
    string_agg(DISTINCT payment_type, ',' ORDER BY payment_type) AS payment_types
FROM stg_order_payments
GROUP BY ALL
