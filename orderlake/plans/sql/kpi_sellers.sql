-- uses: fact_sales, fact_orders, silver_sellers
SELECT
    seller_id,
    state,
    count(DISTINCT order_id) AS orders,
    sum(total_value)::DECIMAL(22, 2) AS gmv,
    round(10 * sum(delivery_delay_days) / count(delivery_delay_days)) / 10 + 0 AS avg_delay_days,
    round(100 * sum(review_score) / count(review_score)) / 100 AS avg_review
FROM fact_sales JOIN silver_sellers USING (seller_id) JOIN fact_orders USING (order_id)
GROUP BY seller_id, state
