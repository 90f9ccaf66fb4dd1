-- References that lead nowhere.
SELECT model, column_name, value, count(*) AS orphan_rows
FROM (
    SELECT 'stg_order_items', 'order_id', order_id FROM stg_order_items ANTI JOIN stg_orders USING (order_id)
    UNION ALL
    SELECT 'fct_order_items', 'product_key', product_key FROM fct_order_items ANTI JOIN dim_product USING (product_key)
    UNION ALL
    SELECT 'fct_order_items', 'seller_key', seller_key FROM fct_order_items ANTI JOIN dim_seller USING (seller_key)
    UNION ALL
    SELECT 'fct_order_items', 'customer_sk', customer_sk FROM fct_order_items ANTI JOIN dim_customer USING (customer_sk)
    UNION ALL
    SELECT 'fct_orders', 'purchase_date_key', purchase_date_key::VARCHAR
    FROM fct_orders WHERE year(purchased_at) NOT BETWEEN 2016 AND 2018
    UNION ALL
    SELECT 'fct_order_items', 'purchase_date_key', purchase_date_key::VARCHAR
    FROM fct_order_items WHERE year(purchased_at) NOT BETWEEN 2016 AND 2018
) AS orphans (model, column_name, value)
WHERE value IS NOT NULL
GROUP BY ALL
