-- The centroid of each zip prefix. Means are cut one place further on, which makes their rounding exact.
SELECT
    zip_code_prefix,
    (trunc(sum(lat) * 10000000)::BIGINT // count(*) * 0.0000001)::DECIMAL(9, 6) AS latitude,
    (trunc(sum(lng) * 10000000)::BIGINT // count(*) * 0.0000001)::DECIMAL(9, 6) AS longitude,
    count(*) AS source_points
FROM (
    SELECT
        lpad(trim(geolocation_zip_code_prefix, ' '), 5, '0') AS zip_code_prefix,
        try_cast(regexp_extract(trim(geolocation_lat, ' '), '^[-+.\deE]+$') AS DECIMAL(38, 20)) AS lat,
        try_cast(regexp_extract(trim(geolocation_lng, ' '), '^[-+.\deE]+$') AS DECIMAL(38, 20)) AS lng
    FROM src_geolocation
)
WHERE lat BETWEEN -33.8 AND 5.3 AND lng BETWEEN -73.99 AND -34.8
GROUP BY zip_code_prefix
