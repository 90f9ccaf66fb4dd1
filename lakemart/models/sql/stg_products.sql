-- Typed products with their best category name.
SELECT
    product_id,
    nullif(trim(product_category_name, ' '), '') AS category_name_pt,
    coalesce(english, category_name_pt, 'unknown') AS category_name,
    translated IS NOT NULL AS has_category_translation,
    try_cast(try_cast(regexp_extract(trim(product_name_lenght, ' '), '^[-+.\deE]+$') AS DECIMAL(10, 0)) AS INTEGER) AS product_name_length,
    try_cast(try_cast(regexp_extract(trim(product_description_lenght, ' '), '^[-+.\deE]+$') AS DECIMAL(10, 0)) AS INTEGER) AS product_description_length,
    try_cast(try_cast(regexp_extract(trim(product_photos_qty, ' '), '^[-+.\deE]+$') AS DECIMAL(10, 0)) AS INTEGER) AS product_photos_qty,
    try_cast(try_cast(regexp_extract(trim(product_weight_g, ' '), '^[-+.\deE]+$') AS DECIMAL(10, 0)) AS INTEGER) AS product_weight_g,
    try_cast(try_cast(regexp_extract(trim(product_length_cm, ' '), '^[-+.\deE]+$') AS DECIMAL(10, 0)) AS INTEGER) AS product_length_cm,
    try_cast(try_cast(regexp_extract(trim(product_height_cm, ' '), '^[-+.\deE]+$') AS DECIMAL(10, 0)) AS INTEGER) AS product_height_cm,
    try_cast(try_cast(regexp_extract(trim(product_width_cm, ' '), '^[-+.\deE]+$') AS DECIMAL(10, 0)) AS INTEGER) AS product_width_cm
FROM src_products
LEFT JOIN (
    SELECT trim(product_category_name, ' ') AS translated, min(product_category_name_english) AS english
    FROM src_category_translation
    GROUP BY ALL
) ON translated = trim(product_category_name, ' ')
