-- Sales by state at purchase and state now.
SELECT
    past.state AS state_then,
    present.state AS state_now,
    count(DISTINCT past.customer_unique_id) AS buyers,
    count(DISTINCT order_id) AS orders,
    count(*) AS units_sold,
    sum(item_price)::DECIMAL(22, 2) AS gmv
FROM wide_lines
JOIN dim_customer AS past USING (customer_sk)
JOIN dim_customer AS present ON present.customer_unique_id = past.customer_unique_id AND present.is_current
WHERE sold
GROUP BY ALL
