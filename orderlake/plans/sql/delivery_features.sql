-- The base features of every delivered order. The distance is the angle between two points of the unit sphere.
-- uses: fact_orders, customer_orders, silver_order_items, dim_product, dim_seller, silver_geolocation
WITH mains AS (
    SELECT DISTINCT ON (order_id) order_id, seller_id, category AS main_category
    FROM silver_order_items JOIN dim_product USING (product_id)
    ORDER BY price DESC, order_item_id NULLS LAST
), points AS (
    SELECT zip_prefix, [cos(north) * cos(east), cos(north) * sin(east), sin(north)] AS point
    FROM (SELECT zip_prefix, radians(lat) AS north, radians(lng) AS east FROM silver_geolocation)
), origins AS (
    SELECT seller_id, state AS seller_state, point AS origin FROM dim_seller LEFT JOIN points USING (zip_prefix)
), destinations AS (
    SELECT
        order_id, delivered_ts, state AS customer_state, point AS destination,
        (estimated_delivery_ts::DATE - date_key)::INTEGER AS promised_days
    FROM customer_orders LEFT JOIN points USING (zip_prefix)
)
SELECT
    order_id, date_key, order_value, freight_value,
    round((100000 * freight_value)::HUGEINT / nullif((100 * order_value)::HUGEINT, 0)) / 1000 + 0 AS freight_ratio,
    items_qty, sellers_qty, max_installments, main_payment_type, promised_days, delivery_days, delivery_delay_days,
    main_category, customer_state, seller_state,
    (customer_state = seller_state)::INTEGER AS same_state,
    round(6371 * 2 * asin(list_distance(origin, destination) / 2), 1) AS distance_km,
    is_bad_review::INTEGER AS label,
    delivered_ts
FROM fact_orders JOIN destinations USING (order_id) JOIN mains USING (order_id) JOIN origins USING (seller_id)
WHERE order_status = 'delivered' AND delivery_days IS NOT NULL
