-- uses: fact_sales, fact_orders, fact_payments
SELECT
    (FROM fact_sales SELECT sum(total_value))::DECIMAL(22, 2) AS gmv_items,
    sum(order_value)::DECIMAL(22, 2) AS gmv_orders,
    (FROM fact_payments SELECT sum(payment_value))::DECIMAL(22, 2) AS total_paid,
    count(*) - count(items_qty) AS orders_without_items,
    count(*) - count(paid_value) AS orders_without_payment,
    count(*) FILTER (paid_value - order_value > 0.01) AS overpaid_orders
FROM fact_orders
