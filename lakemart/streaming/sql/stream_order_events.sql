-- The final event table.
SELECT event_id, order_id, event_type, event_time, item_count, items_value, freight_value FROM first_arrivals
