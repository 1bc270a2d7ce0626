-- Amounts are divided in whole cents, where a half is exact.
-- uses: silver_order_payments, customer_orders
SELECT
    order_id, payment_sequential, customer_unique_id, date_key, payment_type, installments, payment_value,
    (round((100 * payment_value)::BIGINT / installments) / 100)::DECIMAL(12, 2) AS installment_value
FROM silver_order_payments JOIN customer_orders USING (order_id)
