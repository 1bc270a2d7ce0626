-- uses: sales_per_day
WITH days AS (
    SELECT unnest(generate_series(min(date_key), max(date_key), INTERVAL 1 DAY))::DATE AS date_key
    FROM sales_per_day
    WHERE date_key BETWEEN DATE '2017-01-01' AND DATE '2018-08-31'
), filled AS (
    SELECT date_key, coalesce(orders, 0) AS orders FROM days LEFT JOIN sales_per_day USING (date_key)
)
SELECT *, if(count(*) OVER week = 7, avg(orders) OVER week, NULL) AS avg_7d
FROM filled
WINDOW week AS (ORDER BY date_key ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
