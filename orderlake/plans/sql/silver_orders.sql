-- uses: winning_orders
SELECT
    order_id,
    customer_id,
    lower(trim(order_status, ' ')) AS order_status,
    order_purchase_timestamp_read AS purchase_ts,
    order_approved_at_read AS approved_ts,
    order_delivered_customer_date_read AS delivered_ts,
    order_estimated_delivery_date_read AS estimated_delivery_ts,
    (delivered_ts::DATE - estimated_delivery_ts::DATE)::INTEGER AS delivery_delay_days
FROM winning_orders
