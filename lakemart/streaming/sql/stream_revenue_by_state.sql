-- Purchases per month and the state that the buyer lived in.
SELECT
    date_trunc('month', event_time)::DATE AS month_start,
    version.state,
    count(*) AS purchases,
    ifnull(sum(items_value), 0)::DECIMAL(22, 2) AS items_value,
    ifnull(sum(freight_value), 0)::DECIMAL(22, 2) AS freight_value
FROM first_arrivals
LEFT JOIN orders_with_buyer AS buyer USING (order_id)
LEFT JOIN dim_customer AS version ON version.customer_unique_id = buyer.customer_unique_id
    AND valid_from <= event_time AND event_time < coalesce(valid_to, 'infinity')
WHERE event_type = 'order_purchased'
GROUP BY ALL
