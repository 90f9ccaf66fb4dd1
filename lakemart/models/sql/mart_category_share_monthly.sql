-- Share, rank and growth of each category by month.
SELECT
    month_start, category_name, gmv, units_sold, orders,
    ((gmv * 10000000)::BIGINT // nullif(month_gmv * 100, 0)::BIGINT * 0.00001)::DECIMAL(22, 4) AS gmv_share,
    gmv_rank,
    prior_month_gmv,
    (((gmv - prior_month_gmv) * 10000000)::BIGINT // nullif(prior_month_gmv * 100, 0)::BIGINT * 0.00001)::DECIMAL(22, 4) AS gmv_mom_growth
FROM (
    SELECT
        *,
        (SELECT sum(gmv) FROM mart_category_monthly WHERE month_start = own.month_start) AS month_gmv,
        (SELECT count(*) + 1 FROM mart_category_monthly WHERE month_start = own.month_start AND gmv > own.gmv) AS gmv_rank,
        (
            SELECT arg_max(gmv, month_start) FROM mart_category_monthly
            WHERE category_name = own.category_name AND month_start < own.month_start AND gmv IS NOT NULL
        ) AS prior_month_gmv
    FROM mart_category_monthly AS own
    WHERE gmv IS NOT NULL
)
