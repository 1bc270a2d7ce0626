-- uses: fact_orders
SELECT
    order_status,
    count(*) AS orders,
    sum(paid_value)::DECIMAL(22, 2) AS paid_value,
    coalesce(order_status NOT IN ('canceled', 'unavailable'), true) AS is_anomaly
FROM fact_orders
WHERE items_qty IS NULL
GROUP BY order_status
