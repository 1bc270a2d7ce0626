-- uses: fact_sales, fact_orders, silver_sellers
WITH shipments AS (
    SELECT seller_id, order_id, sum(total_value) AS value
    FROM fact_sales
    WHERE order_status NOT IN ('canceled', 'unavailable')
    GROUP BY seller_id, order_id
)
SELECT
    seller_id,
    state,
    count(*) AS orders,
    sum(value)::DECIMAL(22, 2) AS gmv,
    round(10 * sum(delivery_delay_days) / count(delivery_delay_days)) / 10 + 0 AS avg_delay_days,
    round(100 * sum(review_score) / count(review_score)) / 100 AS avg_review
FROM shipments JOIN silver_sellers USING (seller_id) JOIN fact_orders USING (order_id)
GROUP BY seller_id, state
