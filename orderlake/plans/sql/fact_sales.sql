-- uses: silver_order_items, customer_orders
SELECT
    order_id, order_item_id, customer_unique_id, seller_id, product_id, date_key, order_status, price, freight_value,
    (price + freight_value)::DECIMAL(13, 2) AS total_value
FROM silver_order_items JOIN customer_orders USING (order_id)
