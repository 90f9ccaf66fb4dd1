-- The share of each month's orders that break each rule.
SELECT
    month_start,
    rule,
    count(*) AS failing_orders,
    month_size AS orders,
    (count(*) * 100000 // month_size * 0.00001)::DECIMAL(5, 4) AS failure_rate
FROM (
    SELECT *, count(*) OVER (PARTITION BY month_start) AS month_size
    FROM (SELECT order_id, date_trunc('month', purchased_at)::DATE AS month_start FROM stg_orders)
)
JOIN dq_issues ON entity = 'order' AND entity_id = order_id
GROUP BY month_start, rule, month_size
