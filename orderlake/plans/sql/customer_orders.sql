-- The orders of known customers, with buyer and address.
-- uses: silver_orders, silver_customers
SELECT *,
    purchase_ts::DATE AS date_key,
    (delivered_ts::DATE - purchase_ts::DATE)::INTEGER AS delivery_days,
    delivery_delay_days > 0 AS is_late
FROM silver_orders JOIN silver_customers USING (customer_id)
