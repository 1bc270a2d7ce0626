SELECT
    range::DATE AS date_key,
    year(range)::INTEGER AS year,
    quarter(range)::INTEGER AS quarter,
    month(range)::INTEGER AS month,
    strftime(range, '%Y-%m') AS year_month,
    monthname(range) AS month_name,
    dayofweek(range)::INTEGER + 1 AS day_of_week,
    dayname(range) AS day_name,
    isodow(range) >= 6 AS is_weekend
FROM range(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 DAY)
