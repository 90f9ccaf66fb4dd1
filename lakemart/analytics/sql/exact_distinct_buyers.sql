-- The true counts behind the buyer sketches.
SELECT category_name, period, count(*) AS units_sold, count(DISTINCT customer_unique_id) AS buyers
FROM (SELECT *, unnest([strftime(purchased_at, '%Y-%m'), strftime(purchased_at, '%Y'), 'all']) AS period FROM sold_lines)
WHERE purchased_at IS NOT NULL AND customer_unique_id IS NOT NULL
GROUP BY ALL
