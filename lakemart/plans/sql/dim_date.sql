-- Every day of 2016 to 2018.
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
FROM range(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 DAY) AS days(day)
