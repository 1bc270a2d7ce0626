-- uses: customer_orders
WITH sales AS (
    SELECT
        customer_unique_id,
        date_key - lag(date_key) OVER (PARTITION BY customer_unique_id ORDER BY date_key) AS pause
    FROM customer_orders
    WHERE order_status NOT IN ('canceled', 'unavailable') AND customer_unique_id IS NOT NULL
), persons AS (
    SELECT count(*) AS purchases, avg(pause) AS pause FROM sales GROUP BY customer_unique_id
)
SELECT purchases, count(*) AS customers, purchases * count(*) AS orders, avg(pause) AS avg_days_between
FROM persons
GROUP BY purchases
