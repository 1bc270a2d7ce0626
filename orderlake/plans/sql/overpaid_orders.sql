-- uses: fact_orders
SELECT
    order_id, order_value, paid_value,
    (paid_value - order_value)::DECIMAL(22, 2) AS overpayment,
    main_payment_type, max_installments
FROM fact_orders
WHERE overpayment > 0.01
