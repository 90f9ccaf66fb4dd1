-- The rows that no order with a readable purchase time brings in.
SELECT table_name, link_id, if(known, 'undated_order', 'no_order') AS reason, count(*) AS rows_left_behind
FROM (
    SELECT table_name, order_id AS link_id, order_id IN (SELECT order_id FROM stg_orders) AS known
    FROM (
        SELECT 'orders' AS table_name, order_id FROM src_orders
        UNION ALL SELECT 'order_items', order_id FROM src_order_items
        UNION ALL SELECT 'order_payments', order_id FROM src_order_payments
        UNION ALL SELECT 'order_reviews', order_id FROM src_order_reviews
    )
    ANTI JOIN (SELECT order_id FROM stg_orders WHERE purchased_at IS NOT NULL) USING (order_id)
    UNION ALL
    SELECT 'customers', customer_id, customer_id IN (SELECT customer_id FROM stg_orders)
    FROM src_customers
    ANTI JOIN (SELECT customer_id FROM stg_orders WHERE purchased_at IS NOT NULL) USING (customer_id)
)
GROUP BY ALL
