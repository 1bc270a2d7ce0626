-- uses: silver_order_payments
SELECT
    order_id,
    sum(payment_value)::DECIMAL(22, 2) AS paid_value,
    first(payment_type ORDER BY payment_value DESC, payment_sequential NULLS LAST)
        FILTER (payment_value IS NOT NULL) AS main_payment_type,
    max(installments) AS max_installments,
    count(*) AS payments_qty
FROM silver_order_payments
GROUP BY order_id
