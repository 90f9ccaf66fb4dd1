-- Statuses and scores outside their lists.
SELECT 'stg_orders' AS model, 'order_status' AS column_name, order_status AS value, count(*) AS occurrences
FROM stg_orders
WHERE order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
GROUP BY order_status
UNION ALL
SELECT 'stg_order_reviews', 'review_score', review_score::VARCHAR, count(*)
FROM stg_order_reviews
WHERE review_score NOT BETWEEN 1 AND 5
GROUP BY review_score
