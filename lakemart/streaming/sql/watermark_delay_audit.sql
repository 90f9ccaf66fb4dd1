-- What each delay would put at risk.
SELECT
    delay_hours,
    (SELECT count(*) FROM purchase_arrivals) AS purchases,
    count(event_id) AS late_purchases,
    ifnull(sum(items_value), 0)::DECIMAL(22, 2) AS late_items_value,
    count(DISTINCT event_time::DATE) AS days_affected
FROM (VALUES (1), (6), (24), (72), (168), (504)) AS delays (delay_hours)
LEFT JOIN purchase_arrivals ON epoch(lag) >= delay_hours * 3600
GROUP BY delay_hours
