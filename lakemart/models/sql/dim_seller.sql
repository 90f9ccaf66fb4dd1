-- The seller dimension.
SELECT md5(seller_id) AS seller_key, stg_sellers.*, latitude, longitude
FROM stg_sellers LEFT JOIN stg_geolocation USING (zip_code_prefix)
