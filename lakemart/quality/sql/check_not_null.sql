-- Rows that lack a required value.
SELECT model, column_name, row_key, count(*) AS failing_rows
FROM (
    SELECT 'stg_orders', 'purchased_at', order_id FROM stg_orders WHERE purchased_at IS NULL
    UNION ALL
    SELECT 'stg_customers', 'customer_unique_id', customer_id FROM stg_customers WHERE customer_unique_id IS NULL
    UNION ALL
    SELECT 'stg_order_items', 'item_price', order_item_key FROM stg_order_items WHERE item_price IS NULL
    UNION ALL
    SELECT 'fct_order_items', 'purchase_date_key', order_item_key FROM fct_order_items WHERE purchase_date_key IS NULL
    UNION ALL
    SELECT 'fct_order_items', 'product_key', order_item_key FROM fct_order_items WHERE product_key IS NULL
    UNION ALL
    SELECT 'fct_order_items', 'seller_key', order_item_key FROM fct_order_items WHERE seller_key IS NULL
    UNION ALL
    SELECT 'fct_order_items', 'customer_sk', order_item_key FROM fct_order_items WHERE customer_sk IS NULL
) AS failing (model, column_name, row_key)
GROUP BY ALL
