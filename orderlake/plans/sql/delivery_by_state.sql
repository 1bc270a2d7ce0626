-- uses: fact_orders, dim_customer
SELECT
    state,
    count(*) AS orders,
    avg(delivery_days) AS avg_delivery_days,
    100 * sum(is_late::INTEGER) / count(is_late) AS pct_late
FROM fact_orders JOIN dim_customer USING (customer_unique_id)
WHERE order_status = 'delivered' AND delivery_days IS NOT NULL
GROUP BY state
