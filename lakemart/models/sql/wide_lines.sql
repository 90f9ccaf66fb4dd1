-- Every fact line next to its category, if the product is known, and its order's outcomes.
SELECT
    line.*, category_name, customer_unique_id, is_late, review_score, delivered_to_customer_at,
    line.order_status NOT IN ('canceled', 'unavailable') AS sold,
    CASE
        WHEN item_price < 25 THEN '1: <25' WHEN item_price < 50 THEN '2: 25-49' WHEN item_price < 100 THEN '3: 50-99'
        WHEN item_price < 250 THEN '4: 100-249' ELSE '5: 250+'
    END AS price_band
FROM fct_order_items AS line
JOIN fct_orders USING (order_id)
LEFT JOIN dim_product USING (product_key)
