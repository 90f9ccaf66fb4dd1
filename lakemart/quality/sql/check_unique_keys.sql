-- Key values that repeat.
SELECT model, column_name, value, count(*) AS occurrences
FROM (
    SELECT 'src_order_reviews', 'review_id', review_id FROM src_order_reviews
    UNION ALL
    SELECT 'src_order_reviews', 'order_id', order_id FROM src_order_reviews
    UNION ALL
    SELECT 'stg_orders', 'order_id', order_id FROM stg_orders
    UNION ALL
    SELECT 'stg_customers', 'customer_id', customer_id FROM stg_customers
    UNION ALL
    SELECT 'stg_order_items', 'order_item_key', order_item_key FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_reviews', 'order_id', order_id FROM stg_order_reviews
    UNION ALL
    SELECT 'fct_order_items', 'order_item_key', order_item_key FROM fct_order_items
) AS tested (model, column_name, value)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
