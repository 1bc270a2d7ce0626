-- uses: customer_orders, silver_geolocation
WITH persons AS (
    SELECT
        customer_unique_id,
        first(COLUMNS('^(zip_prefix|city|state)$') ORDER BY purchase_ts DESC NULLS LAST, order_id DESC),
        min(purchase_ts) AS first_purchase_ts,
        count(*) AS total_orders
    FROM customer_orders
    GROUP BY customer_unique_id
)
SELECT
    persons.* EXCLUDE (first_purchase_ts, total_orders),
    lat,
    lng,
    first_purchase_ts,
    total_orders,
    total_orders > 1 AS is_repeat_customer
FROM persons LEFT JOIN silver_geolocation USING (zip_prefix)
