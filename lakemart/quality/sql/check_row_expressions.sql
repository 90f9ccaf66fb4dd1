-- Failing and undecided rows of each row condition.
SELECT
    model,
    count(tested.model) AS rows_tested,
    count(tested.model) FILTER (NOT holds) AS rows_failing,
    count(tested.model) FILTER (holds IS NULL) AS rows_unknown,
    rows_failing = 0 AS passed
FROM (VALUES ('stg_order_items'), ('mart_category_monthly'), ('mart_category_share_monthly')) AS models (model)
LEFT JOIN (
    SELECT 'stg_order_items', item_price > 0 FROM stg_order_items
    UNION ALL
    SELECT 'mart_category_monthly', cancel_rate BETWEEN 0 AND 1 AND ifnull(late_delivery_rate, 0) BETWEEN 0 AND 1
    FROM mart_category_monthly
    UNION ALL
    SELECT 'mart_category_share_monthly', gmv_share BETWEEN 0 AND 1 FROM mart_category_share_monthly
) AS tested (model, holds) USING (model)
GROUP BY model
