-- Orders not with the carrier seven days after approval.
SELECT order_id, if(shipped_at IS NULL, 'not_shipped', 'shipped_late') AS alert, approved_at, due_at, shipped_at
FROM (SELECT *, approved_at + INTERVAL 7 DAY AS due_at FROM stream_order_state)
WHERE shipped_at > due_at
    OR shipped_at IS NULL AND delivered_at IS NULL AND due_at < (SELECT max(event_time) FROM first_arrivals)
