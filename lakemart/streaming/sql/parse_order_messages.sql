-- Every message with its verdict.
SELECT message_id, event_id, order_id, event_type, event_time, item_count, items_value, freight_value, reject_reason
FROM judged_messages
