-- uses: daily_orders
SELECT
    first(date_key ORDER BY orders DESC, date_key) AS peak_date,
    max(orders) AS peak_orders,
    median(orders) FILTER (date_key BETWEEN DATE '2017-10-01' AND DATE '2017-11-15') AS typical_orders,
    peak_orders / nullif(typical_orders, 0) AS peak_ratio,
    strftime(peak_date, '%m-%d') BETWEEN '11-22' AND '11-28' AS is_black_friday
FROM daily_orders
HAVING count(*) > 0
