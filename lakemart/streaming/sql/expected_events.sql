-- The events that the exported orders should have sent, without their JSON text.
SELECT
    md5(order_id || '|' || event_type) AS event_id, order_id, event_type, event_time,
    CASE event_type WHEN 'order_purchased' THEN ifnull(item_count, 0)::INTEGER END AS item_count,
    CASE event_type WHEN 'order_purchased' THEN ifnull(items_value, 0) END AS items_value,
    CASE event_type WHEN 'order_purchased' THEN ifnull(freight_value, 0) END AS freight_value
FROM order_milestones LEFT JOIN int_order_item_totals USING (order_id)
