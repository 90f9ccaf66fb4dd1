-- The share of orders with lines that were paid another amount.
SELECT
    count(*) AS orders,
    count(*) FILTER (dq_payment_mismatch) AS mismatched_orders,
    ((mismatched_orders * 100000)::BIGINT // nullif(count(*), 0)::BIGINT * 0.00001)::DECIMAL(5, 4) AS mismatch_rate,
    CASE WHEN mismatched_orders * 100 > count(*) THEN 'warn' ELSE 'pass' END AS status
FROM fct_orders
WHERE item_count > 0
