-- Sales with subtotals.
SELECT
    CASE grouping(year, quarter, category_name) WHEN 0 THEN 'category' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
    year, quarter, category_name,
    count(*) AS units_sold,
    sum(item_price)::DECIMAL(22, 2) AS gmv,
    (sum(item_price) FILTER (isodow(purchased_at) >= 6))::DECIMAL(22, 2) AS weekend_gmv,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_unique_id) AS buyers,
    count(DISTINCT seller_key) AS sellers
FROM (SELECT *, year(purchased_at)::INTEGER AS year, quarter(purchased_at)::INTEGER AS quarter FROM sold_lines)
WHERE year BETWEEN 2016 AND 2018
GROUP BY ROLLUP (year, quarter, category_name)
HAVING count(*) > 0
