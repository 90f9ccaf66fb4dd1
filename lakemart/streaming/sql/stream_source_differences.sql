-- Milestones on which the messages and the export disagree.
SELECT
    order_id,
    event_type,
    CASE
        WHEN stream_time IS NULL THEN 'missing_in_stream' WHEN event_time IS NULL THEN 'missing_in_source'
        ELSE 'time_differs'
    END AS difference,
    stream_time,
    event_time AS source_time
FROM (SELECT order_id, event_type, arg_min(event_time, arrival) AS stream_time FROM first_arrivals GROUP BY ALL)
FULL JOIN order_milestones USING (order_id, event_type)
WHERE stream_time IS DISTINCT FROM event_time
