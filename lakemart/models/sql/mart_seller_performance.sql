-- Seller scorecards; "once" marks one line of each order.
SELECT
    seller_id,
    state AS seller_state,
    count(DISTINCT order_id) AS orders,
    count(product_key) FILTER (sold) AS units_sold,
    (sum(item_price) FILTER (sold AND product_key IS NOT NULL))::DECIMAL(22, 2) AS gmv,
    count(DISTINCT category_name) AS categories_sold,
    ((sum(seconds) FILTER (once) * 1000)::BIGINT // nullif(86400 * count(seconds) FILTER (once), 0) * 0.001)::DECIMAL(12, 2) AS avg_delivery_days,
    ((count(*) FILTER (once AND is_late) * 100000)::BIGINT // nullif(count(is_late) FILTER (once), 0)::BIGINT * 0.00001)::DECIMAL(5, 4) AS late_delivery_rate,
    ((sum(review_score) FILTER (once) * 1000)::BIGINT // nullif(count(review_score) FILTER (once), 0) * 0.001)::DECIMAL(12, 2) AS avg_review_score,
    ((count(*) FILTER (once AND order_status = 'canceled') * 100000)::BIGINT // nullif(count(*) FILTER (once), 0)::BIGINT * 0.00001)::DECIMAL(5, 4) AS cancel_rate,
    (ntile(4) OVER (ORDER BY gmv DESC NULLS LAST, seller_id))::INTEGER AS gmv_quartile
FROM (
    SELECT
        *,
        date_diff('second', purchased_at, delivered_to_customer_at) AS seconds,
        row_number() OVER (PARTITION BY order_id, seller_key) = 1 AS once
    FROM wide_lines
)
JOIN dim_seller USING (seller_key)
GROUP BY seller_id, state
HAVING count(product_key) > 0
