-- Values that are not blank yet cannot be typed.
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'src_orders', 'order_purchase_timestamp', order_purchase_timestamp, 'time' FROM src_orders
    UNION ALL
    SELECT 'src_orders', 'order_approved_at', order_approved_at, 'time' FROM src_orders
    UNION ALL
    SELECT 'src_orders', 'order_delivered_carrier_date', order_delivered_carrier_date, 'time' FROM src_orders
    UNION ALL
    SELECT 'src_orders', 'order_delivered_customer_date', order_delivered_customer_date, 'time' FROM src_orders
    UNION ALL
    SELECT 'src_orders', 'order_estimated_delivery_date', order_estimated_delivery_date, 'time' FROM src_orders
    UNION ALL
    SELECT 'src_order_items', 'order_item_id', order_item_id, 'int' FROM src_order_items
    UNION ALL
    SELECT 'src_order_items', 'shipping_limit_date', shipping_limit_date, 'time' FROM src_order_items
    UNION ALL
    SELECT 'src_order_items', 'price', price, 'money' FROM src_order_items
    UNION ALL
    SELECT 'src_order_items', 'freight_value', freight_value, 'money' FROM src_order_items
    UNION ALL
    SELECT 'src_order_payments', 'payment_sequential', payment_sequential, 'int' FROM src_order_payments
    UNION ALL
    SELECT 'src_order_payments', 'payment_installments', payment_installments, 'int' FROM src_order_payments
    UNION ALL
    SELECT 'src_order_payments', 'payment_value', payment_value, 'money' FROM src_order_payments
    UNION ALL
    SELECT 'src_order_reviews', 'review_score', review_score, 'int' FROM src_order_reviews
    UNION ALL
    SELECT 'src_order_reviews', 'review_creation_date', review_creation_date, 'time' FROM src_order_reviews
    UNION ALL
    SELECT 'src_order_reviews', 'review_answer_timestamp', review_answer_timestamp, 'time' FROM src_order_reviews
    UNION ALL
    SELECT 'src_products', 'product_name_lenght', product_name_lenght, 'int' FROM src_products
    UNION ALL
    SELECT 'src_products', 'product_description_lenght', product_description_lenght, 'int' FROM src_products
    UNION ALL
    SELECT 'src_products', 'product_photos_qty', product_photos_qty, 'int' FROM src_products
    UNION ALL
    SELECT 'src_products', 'product_weight_g', product_weight_g, 'int' FROM src_products
    UNION ALL
    SELECT 'src_products', 'product_length_cm', product_length_cm, 'int' FROM src_products
    UNION ALL
    SELECT 'src_products', 'product_height_cm', product_height_cm, 'int' FROM src_products
    UNION ALL
    SELECT 'src_products', 'product_width_cm', product_width_cm, 'int' FROM src_products
    UNION ALL
    SELECT 'src_geolocation', 'geolocation_lat', geolocation_lat, 'number' FROM src_geolocation
    UNION ALL
    SELECT 'src_geolocation', 'geolocation_lng', geolocation_lng, 'number' FROM src_geolocation
) AS typed (table_name, column_name, raw_value, expected_kind)
WHERE trim(raw_value, ' ') <> '' AND CASE expected_kind
    WHEN 'time' THEN try_cast(regexp_extract(trim(raw_value, ' '), '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) IS NULL
    WHEN 'number' THEN try_cast(regexp_extract(trim(raw_value, ' '), '^[-+.\deE]+$') AS DECIMAL(38, 20)) IS NULL
    WHEN 'money' THEN try_cast(regexp_extract(trim(raw_value, ' '), '^[-+.\deE]+$') AS DECIMAL(12, 2)) IS NULL
    ELSE try_cast(try_cast(regexp_extract(trim(raw_value, ' '), '^[-+.\deE]+$') AS DECIMAL(10, 0)) AS INTEGER) IS NULL
END
GROUP BY ALL
