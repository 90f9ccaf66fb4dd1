-- Lines, prices and freight per order.
SELECT
    order_id,
    count(*) AS item_count,
    sum(item_price)::DECIMAL(22, 2) AS items_value,
    sum(freight_value)::DECIMAL(22, 2) AS freight_value
FROM stg_order_items
GROUP BY ALL
