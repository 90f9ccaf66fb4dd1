-- The sum of each month's shares.
SELECT
    month_start,
    count(*) AS categories,
    sum(gmv_share)::DECIMAL(22, 4) AS total_share,
    (total_share BETWEEN 0.99 AND 1.01) IS NOT FALSE AS passed
FROM mart_category_share_monthly
GROUP BY month_start
