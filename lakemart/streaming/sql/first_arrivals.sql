-- The first valid message of each event id.
SELECT * FROM judged_messages
WHERE reject_reason IS NULL
QUALIFY arrival = min(arrival) OVER (PARTITION BY event_id)
