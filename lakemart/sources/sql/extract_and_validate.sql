-- Header verdicts and checksums, for headers whose names hold no comma or line break.
SELECT
    file_id,
    source_name,
    len(expected) > 0 AND found = expected AS header_ok,
    ifnull(array_to_string([name FOR name IN expected IF name NOT IN found], ','), '') AS missing,
    ifnull(array_to_string([name FOR name IN found IF name NOT IN expected], ','), '') AS unexpected,
    list_has_all(found, expected) AND list_has_all(expected, found) AS same_names,
    sha256(content) AS sha256
FROM (
    SELECT
        *,
        ifnull(declared, []) AS expected,
        regexp_extract(content, '^\x{FEFF}?([^\r\n]*)', 1) AS header,
        [trim(name, '" ' || chr(9)) FOR name IN string_split(header, ',') IF header <> ''] AS found
    FROM landed_files
    LEFT JOIN (VALUES
        ('orders', (SELECT list(column_name) FROM (DESCRIBE src_orders))),
        ('order_items', (SELECT list(column_name) FROM (DESCRIBE src_order_items))),
        ('order_payments', (SELECT list(column_name) FROM (DESCRIBE src_order_payments))),
        ('order_reviews', (SELECT list(column_name) FROM (DESCRIBE src_order_reviews))),
        ('customers', (SELECT list(column_name) FROM (DESCRIBE src_customers))),
        ('products', (SELECT list(column_name) FROM (DESCRIBE src_products))),
        ('sellers', (SELECT list(column_name) FROM (DESCRIBE src_sellers))),
        ('category_translation', (SELECT list(column_name) FROM (DESCRIBE src_category_translation))),
        ('geolocation', (SELECT list(column_name) FROM (DESCRIBE src_geolocation)))
    ) AS sources (source_name, declared) USING (source_name)
)
