-- uses: silver_order_items
SELECT
    order_id,
    count(*) AS items_qty,
    count(DISTINCT seller_id) AS sellers_qty,
    sum(price)::DECIMAL(22, 2) AS items_value,
    sum(freight_value)::DECIMAL(22, 2) AS freight_value
FROM silver_order_items
GROUP BY order_id
