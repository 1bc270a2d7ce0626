-- One point per delivery, at the buyer's latest coordinates.
-- uses: fact_orders, dim_customer
SELECT order_id, lng, lat, delivery_days
FROM fact_orders JOIN dim_customer USING (customer_unique_id)
WHERE order_status = 'delivered' AND COLUMNS('^(delivery_days|lat|lng)$') IS NOT NULL
