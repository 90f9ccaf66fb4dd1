-- The true values behind the delivery percentiles.
SELECT state, date_trunc('month', fct_orders.purchased_at)::DATE AS month_start, list(delivery_days ORDER BY delivery_days) AS days
FROM fct_orders JOIN orders_with_buyer USING (order_id)
WHERE delivery_days >= 0
GROUP BY ALL
