-- Typed orders.
SELECT
    order_id,
    customer_id,
    lower(trim(order_status, ' ')) AS order_status,
    try_cast(regexp_extract(trim(order_purchase_timestamp, ' '), '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS purchased_at,
    try_cast(regexp_extract(trim(order_approved_at, ' '), '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS approved_at,
    try_cast(regexp_extract(trim(order_delivered_carrier_date, ' '), '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS delivered_to_carrier_at,
    try_cast(regexp_extract(trim(order_delivered_customer_date, ' '), '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS delivered_to_customer_at,
    try_cast(regexp_extract(trim(order_estimated_delivery_date, ' '), '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS estimated_delivery_at
FROM src_orders
