-- Sellers with a cleaned address.
SELECT
    seller_id,
    lpad(trim(seller_zip_code_prefix, ' '), 5, '0') AS zip_code_prefix,
    lower(trim(seller_city, ' ')) AS city,
    upper(trim(seller_state, ' ')) AS state
FROM src_sellers
