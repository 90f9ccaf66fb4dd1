-- The final state table.
SELECT
    order_id,
    arg_max(event_type, stage) AS current_stage,
    max(stage) AS stage_rank,
    arg_min(event_time, arrival) FILTER (stage = 1) AS purchased_at,
    arg_min(event_time, arrival) FILTER (stage = 2) AS approved_at,
    arg_min(event_time, arrival) FILTER (stage = 3) AS shipped_at,
    arg_min(event_time, arrival) FILTER (stage = 4) AS delivered_at
FROM (
    SELECT *, list_position(['order_purchased', 'order_approved', 'order_shipped', 'order_delivered'], event_type) AS stage
    FROM first_arrivals
)
GROUP BY order_id
