-- Open and overdue orders per day.
SELECT
    calendar_date,
    count(*) FILTER (bought = calendar_date) AS purchased_orders,
    count(*) FILTER (arrived = calendar_date) AS delivered_orders,
    count(*) FILTER (arrived > calendar_date) AS open_orders,
    count(*) FILTER (arrived > calendar_date AND promised < calendar_date) AS overdue_orders
FROM (SELECT range::DATE AS calendar_date FROM range(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 DAY))
LEFT JOIN (
    SELECT
        purchased_at::DATE AS bought,
        coalesce(delivered_to_customer_at::DATE, 'infinity') AS arrived,
        estimated_delivery_at::DATE AS promised
    FROM stg_orders
    WHERE order_status NOT IN ('canceled', 'unavailable') AND (delivered_to_customer_at < purchased_at) IS NOT TRUE
) ON calendar_date BETWEEN bought AND arrived
GROUP BY calendar_date
