-- Returning buyers by month of first purchase.
SELECT
    cohort_month,
    date_diff('month', cohort_month, date_trunc('month', purchased_at)::DATE)::INTEGER AS months_since,
    count(DISTINCT customer_unique_id) AS active_buyers,
    cohort_size,
    ((active_buyers * 100000)::BIGINT // nullif(cohort_size, 0)::BIGINT * 0.00001)::DECIMAL(5, 4) AS retention_rate,
    count(*) AS orders,
    sum(items_value)::DECIMAL(22, 2) AS items_value
FROM (
    SELECT *, count(DISTINCT customer_unique_id) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT *, date_trunc('month', min(purchased_at) OVER (PARTITION BY customer_unique_id))::DATE AS cohort_month
        FROM fct_orders
        WHERE customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
    )
)
GROUP BY cohort_month, months_since, cohort_size
