-- Lines whose customer version has another address than their order.
SELECT
    order_item_key, customer_sk,
    own.zip_code_prefix AS order_zip, own.city AS order_city, own.state AS order_state,
    version.zip_code_prefix AS version_zip, version.city AS version_city, version.state AS version_state
FROM fct_order_items
JOIN orders_with_buyer AS own USING (order_id)
JOIN dim_customer AS version USING (customer_sk)
WHERE order_zip IS DISTINCT FROM version_zip
    OR order_city IS DISTINCT FROM version_city
    OR order_state IS DISTINCT FROM version_state
