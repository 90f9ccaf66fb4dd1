-- Every message with its place in arrival order, fields and verdict. Trailing text must hold no brace.
SELECT
    order_messages.*,
    row_number() OVER (ORDER BY arrived_at, order_messages.message_id) AS arrival,
    fields.* EXCLUDE (message_id),
    CASE
        WHEN fields.message_id IS NULL THEN 'malformed_json'
        WHEN event_id || order_id || event_type || event_time IS NULL THEN 'missing_required_field'
        WHEN event_type NOT IN ('order_purchased', 'order_approved', 'order_shipped', 'order_delivered')
            THEN 'unknown_event_type'
        WHEN items_value < 0 THEN 'negative_amount'
    END AS reject_reason
FROM order_messages
LEFT JOIN (
    SELECT
        message_id,
        CASE WHEN json_type(body, '$.event_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN body ->> 'event_id' END AS event_id,
        CASE WHEN json_type(body, '$.order_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN body ->> 'order_id' END AS order_id,
        CASE WHEN json_type(body, '$.event_type') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN body ->> 'event_type' END AS event_type,
        try_strptime(body ->> 'event_time', '%Y-%m-%dT%H:%M:%S') AS event_time,
        CASE WHEN json_type(body, '$.item_count') LIKE '%INT' THEN try_cast(body ->> 'item_count' AS INTEGER) END AS item_count,
        try_cast(body ->> 'items_value' AS DECIMAL(12, 2)) AS items_value,
        try_cast(body ->> 'freight_value' AS DECIMAL(12, 2)) AS freight_value
    FROM (SELECT message_id, try_cast(regexp_extract(value, '^\s*\{.*\}') AS JSON) AS body FROM order_messages)
) AS fields ON fields.message_id = order_messages.message_id AND coalesce(event_id, order_id) IS NOT NULL
