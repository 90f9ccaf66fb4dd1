-- The order fact.
SELECT
    order_id,
    strftime(purchased_at, '%Y%m%d')::INTEGER AS purchase_date_key,
    strftime(delivered_to_customer_at, '%Y%m%d')::INTEGER AS delivered_date_key,
    customer_unique_id, order_status,
    purchased_at, approved_at, delivered_to_carrier_at, delivered_to_customer_at, estimated_delivery_at,
    ifnull(totals.item_count, 0) AS item_count,
    ifnull(totals.items_value, 0) AS items_value,
    ifnull(totals.freight_value, 0) AS freight_value,
    payment_value, payment_types, review_score,
    date_diff('second', purchased_at, delivered_to_customer_at) / 86400 AS delivery_days,
    date_diff('day', estimated_delivery_at::DATE, delivered_to_customer_at::DATE) > 0 AS is_late,
    totals.item_count IS NULL AS dq_no_items,
    ifnull(payment_value, 0) - ifnull(totals.items_value, 0) - ifnull(totals.freight_value, 0)
        NOT BETWEEN -1 AND 1 AS dq_payment_mismatch
FROM orders_with_buyer
LEFT JOIN int_order_item_totals AS totals USING (order_id)
LEFT JOIN int_order_payments USING (order_id)
LEFT JOIN stg_order_reviews USING (order_id)
