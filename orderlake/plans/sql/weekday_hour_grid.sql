-- uses: silver_orders
SELECT (range // 24)::INTEGER AS weekday, (range % 24)::INTEGER AS hour, count(order_id) AS orders
FROM range(168) LEFT JOIN silver_orders ON range = 24 * (isodow(purchase_ts) - 1) + hour(purchase_ts)
GROUP BY range
