-- The product dimension.
SELECT
    md5(product_id) AS product_key, product_id, category_name, category_name_pt, product_photos_qty, product_weight_g,
    try_cast(product_length_cm::HUGEINT * product_height_cm * product_width_cm AS BIGINT) AS product_volume_cm3
FROM stg_products
