-- Figures per month and category; "once" marks one line of each order.
SELECT
    date_trunc('month', purchased_at)::DATE AS month_start,
    category_name,
    count(DISTINCT order_id) AS orders,
    count(*) FILTER (sold) AS units_sold,
    (sum(item_price) FILTER (sold))::DECIMAL(22, 2) AS gmv,
    (sum(freight_value) FILTER (sold))::DECIMAL(22, 2) AS freight_revenue,
    ((sum(item_price) * 1000)::BIGINT // nullif(count(item_price), 0) * 0.001)::DECIMAL(12, 2) AS avg_item_price,
    ((count(*) FILTER (once AND is_late) * 100000)::BIGINT // nullif(count(is_late) FILTER (once), 0)::BIGINT * 0.00001)::DECIMAL(5, 4) AS late_delivery_rate,
    ((sum(review_score) FILTER (once) * 1000)::BIGINT // nullif(count(review_score) FILTER (once), 0) * 0.001)::DECIMAL(12, 2) AS avg_review_score,
    ((count(*) FILTER (once AND order_status = 'canceled') * 100000)::BIGINT // nullif(count(*) FILTER (once), 0)::BIGINT * 0.00001)::DECIMAL(5, 4) AS cancel_rate
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, category_name) = 1 AS once FROM wide_lines)
WHERE product_key IS NOT NULL AND year(purchased_at) BETWEEN 2016 AND 2018
GROUP BY ALL
