-- Categories that share a basket.
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY category_name) AS holding FROM (SELECT DISTINCT order_id, category_name FROM sold_lines)
)
SELECT
    a.category_name AS category_a, b.category_name AS category_b,
    count(*) AS orders_both, a.holding AS orders_a, b.holding AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / a.holding / b.holding AS lift
FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.category_name < b.category_name
GROUP BY a.category_name, b.category_name, a.holding, b.holding
