-- uses: silver_orders, winning_orders, silver_order_items
SELECT
    order_id,
    purchase_ts,
    order_delivered_carrier_date_read AS carrier_ts,
    delivered_ts,
    delivery_delay_days > 0 AS is_late,
    bool_or(shipping_limit_ts < order_delivered_carrier_date_read)::INTEGER AS seller_shipped_late
FROM silver_orders JOIN winning_orders USING (order_id) LEFT JOIN silver_order_items USING (order_id)
GROUP BY ALL
