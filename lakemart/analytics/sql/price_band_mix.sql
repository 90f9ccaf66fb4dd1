-- Shares of units and of value per price band.
SELECT
    *,
    ((units_sold * 100000)::BIGINT // nullif(sum(units_sold) OVER (), 0)::BIGINT * 0.00001)::DECIMAL(5, 4) AS unit_share,
    ((gmv * 10000000)::BIGINT // nullif(sum(gmv) OVER () * 100, 0)::BIGINT * 0.00001)::DECIMAL(22, 4) AS gmv_share
FROM (
    SELECT price_band, count(*) AS units_sold, count(DISTINCT order_id) AS orders, sum(item_price)::DECIMAL(22, 2) AS gmv
    FROM sold_lines
    GROUP BY ALL
)
