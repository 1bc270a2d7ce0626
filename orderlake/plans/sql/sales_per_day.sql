-- uses: customer_orders
SELECT date_key, count(*) AS orders
FROM customer_orders
WHERE date_key IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
GROUP BY date_key
