-- Every staging test with its number of violations.
SELECT *, failures = 0 AS passed, max(failures) OVER () = 0 AS marts_allowed
FROM (
    SELECT 'stg_orders', 'order_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_orders GROUP BY order_id HAVING count(order_id) > 1)
    UNION ALL
    SELECT 'stg_order_items', 'order_item_key', 'unique', count(*)
    FROM (SELECT 1 FROM stg_order_items GROUP BY order_item_key HAVING count(order_item_key) > 1)
    UNION ALL
    SELECT 'stg_order_reviews', 'order_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_order_reviews GROUP BY order_id HAVING count(order_id) > 1)
    UNION ALL
    SELECT 'stg_customers', 'customer_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_customers GROUP BY customer_id HAVING count(customer_id) > 1)
    UNION ALL
    SELECT 'stg_products', 'product_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_products GROUP BY product_id HAVING count(product_id) > 1)
    UNION ALL
    SELECT 'stg_sellers', 'seller_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_sellers GROUP BY seller_id HAVING count(seller_id) > 1)
    UNION ALL
    SELECT 'stg_geolocation', 'zip_code_prefix', 'unique', count(*)
    FROM (SELECT 1 FROM stg_geolocation GROUP BY zip_code_prefix HAVING count(zip_code_prefix) > 1)
    UNION ALL
    SELECT 'stg_orders', 'order_id', 'not_null', count(*) - count(order_id) FROM stg_orders
    UNION ALL
    SELECT 'stg_order_items', 'order_item_key', 'not_null', count(*) - count(order_item_key) FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_reviews', 'order_id', 'not_null', count(*) - count(order_id) FROM stg_order_reviews
    UNION ALL
    SELECT 'stg_customers', 'customer_id', 'not_null', count(*) - count(customer_id) FROM stg_customers
    UNION ALL
    SELECT 'stg_products', 'product_id', 'not_null', count(*) - count(product_id) FROM stg_products
    UNION ALL
    SELECT 'stg_sellers', 'seller_id', 'not_null', count(*) - count(seller_id) FROM stg_sellers
    UNION ALL
    SELECT 'stg_geolocation', 'zip_code_prefix', 'not_null', count(*) - count(zip_code_prefix) FROM stg_geolocation
    UNION ALL
    SELECT 'stg_orders', 'purchased_at', 'not_null', count(*) - count(purchased_at) FROM stg_orders
    UNION ALL
    SELECT 'stg_order_items', 'item_price', 'not_null', count(*) - count(item_price) FROM stg_order_items
    UNION ALL
    SELECT 'stg_customers', 'customer_unique_id', 'not_null', count(*) - count(customer_unique_id) FROM stg_customers
    UNION ALL
    SELECT 'stg_orders', 'order_status', 'accepted_values', count(*) FROM stg_orders
    WHERE order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
    UNION ALL
    SELECT 'stg_order_reviews', 'review_score', 'accepted_values', count(*)
    FROM stg_order_reviews WHERE review_score NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'stg_order_items', 'order_id', 'relationships', count(*)
    FROM stg_order_items ANTI JOIN stg_orders USING (order_id)
    UNION ALL
    SELECT 'stg_order_items', 'item_price', 'expression_is_true', count(*) FROM stg_order_items WHERE item_price <= 0
) AS tests (model, column_name, test, failures)
