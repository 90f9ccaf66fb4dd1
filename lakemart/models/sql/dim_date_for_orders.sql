-- Every day of each year with a purchase or a delivery.
SELECT
    strftime(day, '%Y%m%d')::INTEGER AS date_key,
    day::DATE AS calendar_date,
    year(day)::INTEGER AS year,
    quarter(day)::INTEGER AS quarter,
    month(day)::INTEGER AS month,
    strftime(day, '%b') AS month_name,
    date_trunc('month', day)::DATE AS month_start,
    isodow(day)::INTEGER AS iso_day_of_week,
    isodow(day) > 5 AS is_weekend
FROM (
    SELECT unnest(range(new_year, new_year + INTERVAL 1 YEAR, INTERVAL 1 DAY)) AS day
    FROM (
        SELECT date_trunc('year', purchased_at) AS new_year FROM stg_orders
        UNION SELECT date_trunc('year', delivered_to_customer_at) FROM stg_orders
    )
)
