-- Review scores by days past the promised day.
SELECT
    CASE
        WHEN delay <= -7 THEN '1: 7+ days early' WHEN delay <= 0 THEN '2: early or on time'
        WHEN delay <= 3 THEN '3: 1-3 days late' WHEN delay <= 7 THEN '4: 4-7 days late' ELSE '5: 8+ days late'
    END AS delivery_bucket,
    count(*) AS orders,
    ((sum(review_score) * 1000)::BIGINT // nullif(count(review_score), 0) * 0.001)::DECIMAL(12, 2) AS avg_review_score,
    ((count(*) FILTER (review_score <= 2) * 100000)::BIGINT // nullif(count(review_score <= 2), 0)::BIGINT * 0.00001)::DECIMAL(5, 4) AS low_review_rate
FROM (SELECT *, date_diff('day', estimated_delivery_at::DATE, delivered_to_customer_at::DATE) AS delay FROM fct_orders)
WHERE delivered_date_key IS NOT NULL AND review_score IS NOT NULL
GROUP BY ALL
