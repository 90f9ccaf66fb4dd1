-- Freight and lateness by distance.
SELECT
    CASE
        WHEN km < 100 THEN '1: <100' WHEN km < 300 THEN '2: 100-299' WHEN km < 1000 THEN '3: 300-999'
        WHEN km >= 1000 THEN '4: 1000+' ELSE 'unknown'
    END AS distance_band,
    count(*) AS lines,
    avg(km) AS avg_km,
    ((sum(freight_value) * 1000)::BIGINT // nullif(count(freight_value), 0) * 0.001)::DECIMAL(12, 2) AS avg_freight,
    ((count(*) FILTER (is_late) * 100000)::BIGINT // nullif(count(is_late), 0)::BIGINT * 0.00001)::DECIMAL(5, 4) AS late_delivery_rate
FROM (
    SELECT
        freight_value,
        is_late,
        2 * 6371 * asin(sqrt(
            sin(radians(buyer.latitude - seller.latitude) / 2) ^ 2
            + cos(radians(buyer.latitude)) * cos(radians(seller.latitude)) * sin(radians(buyer.longitude - seller.longitude) / 2) ^ 2
        )) AS km
    FROM wide_lines
    JOIN orders_with_buyer USING (order_id)
    LEFT JOIN stg_geolocation AS buyer USING (zip_code_prefix)
    LEFT JOIN dim_seller AS seller USING (seller_key)
)
GROUP BY ALL
