-- Sold lines per category and price band.
SELECT
    category_name,
    price_band,
    count(*) AS units_sold,
    count(DISTINCT order_id) AS orders,
    sum(item_price)::DECIMAL(22, 2) AS gmv,
    ((sum(item_price) * 1000)::BIGINT // nullif(count(item_price), 0) * 0.001)::DECIMAL(12, 2) AS avg_item_price,
    ((sum(review_score) * 1000)::BIGINT // nullif(count(review_score), 0) * 0.001)::DECIMAL(12, 2) AS avg_review_score,
    ((count(*) FILTER (is_late) * 100000)::BIGINT // nullif(count(is_late), 0)::BIGINT * 0.00001)::DECIMAL(5, 4) AS late_delivery_rate
FROM wide_lines
WHERE sold AND product_key IS NOT NULL
GROUP BY ALL
