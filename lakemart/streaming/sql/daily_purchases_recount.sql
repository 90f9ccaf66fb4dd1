-- Exact purchases per day.
SELECT
    event_time::DATE AS purchase_date,
    count(*) AS orders,
    count(*) FILTER (lag IS NULL OR lag < INTERVAL 3 DAY) AS on_time_orders,
    sum(copies - 1)::BIGINT AS duplicate_messages,
    ifnull(sum(items_value), 0)::DECIMAL(22, 2) AS items_value,
    ifnull(sum(freight_value), 0)::DECIMAL(22, 2) AS freight_value,
    event_time::DATE + INTERVAL 4 DAY <= max(newest) AS is_final
FROM purchase_arrivals
GROUP BY event_time::DATE
