-- Running shares of merchandise value down the seller ranking.
SELECT
    seller_id, place AS position, gmv, gmv_quartile, cumulative_gmv,
    ((cumulative_gmv * 10000000)::BIGINT // nullif(sum(gmv) OVER () * 100, 0)::BIGINT * 0.00001)::DECIMAL(22, 4) AS cumulative_gmv_share,
    ((place * 100000)::BIGINT // nullif(count(*) OVER (), 0)::BIGINT * 0.00001)::DECIMAL(5, 4) AS seller_share
FROM (
    SELECT *, row_number() OVER ranking AS place, (sum(ifnull(gmv, 0)) OVER ranking)::DECIMAL(22, 2) AS cumulative_gmv
    FROM mart_seller_performance
    WINDOW ranking AS (ORDER BY gmv DESC NULLS LAST, seller_id)
)
