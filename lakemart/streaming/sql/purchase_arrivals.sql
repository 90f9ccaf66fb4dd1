-- The first arrival of each purchase, with how far it lagged behind those before it.
SELECT
    *,
    max(event_time) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - event_time AS lag,
    max(event_time) OVER () AS newest,
    count(*) OVER (PARTITION BY event_id) AS copies
FROM judged_messages
WHERE reject_reason IS NULL AND event_type = 'order_purchased'
QUALIFY arrival = min(arrival) OVER (PARTITION BY event_id)
