-- Every record with every rule it breaks.
SELECT entity, entity_id, rule
FROM (
    SELECT
        'order' AS entity, order_id AS entity_id,
        delivered_to_customer_at < purchased_at AS delivered_before_purchase,
        order_status = 'delivered' AND delivered_to_customer_at IS NULL AS delivered_status_without_delivery_date,
        delivered_to_carrier_at < approved_at AS carrier_pickup_before_approval
    FROM stg_orders
    UNION ALL BY NAME
    SELECT
        'order' AS entity, order_id AS entity_id,
        dq_no_items AS order_without_items,
        dq_payment_mismatch AND NOT dq_no_items AS payment_differs_from_items_plus_freight
    FROM fct_orders
    UNION ALL BY NAME
    SELECT
        'product' AS entity, product_id AS entity_id,
        category_name_pt IS NULL AS product_missing_category,
        category_name_pt IS NOT NULL AND NOT has_category_translation AS category_missing_translation
    FROM stg_products
    UNION ALL BY NAME
    SELECT 'seller' AS entity, seller_id AS entity_id, latitude IS NULL AS seller_zip_not_in_geolocation
    FROM dim_seller
) UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (entity, entity_id))))
WHERE broken
