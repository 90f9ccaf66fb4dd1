-- Counts and durations per month and step.
SELECT
    month_start, step, started, completed, out_of_order,
    durations[(len(durations) + 1) // 2] AS median_seconds,
    durations[(len(durations) * 9 + 9) // 10] AS p90_seconds,
    ((list_sum(durations) * 1000)::BIGINT // nullif(len(durations) * 3600, 0) * 0.001)::DECIMAL(12, 2) AS avg_hours
FROM (
    SELECT
        date_trunc('month', purchased_at)::DATE AS month_start,
        step,
        count(began) AS started,
        count(ended - began) AS completed,
        count(*) FILTER (ended < began) AS out_of_order,
        list_sort(list(date_diff('second', began, ended)) FILTER (ended >= began)) AS durations
    FROM (
        SELECT purchased_at, 'approval', purchased_at, approved_at FROM stg_orders
        UNION ALL
        SELECT purchased_at, 'handover', approved_at, delivered_to_carrier_at FROM stg_orders
        UNION ALL
        SELECT purchased_at, 'delivery', delivered_to_carrier_at, delivered_to_customer_at FROM stg_orders
    ) AS steps (purchased_at, step, began, ended)
    WHERE purchased_at IS NOT NULL
    GROUP BY ALL
)
