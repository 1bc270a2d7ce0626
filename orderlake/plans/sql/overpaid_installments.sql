-- uses: fact_orders
SELECT
    paid_value - order_value > 0.01 AS overpaid,
    count(*) AS orders,
    round(10 * sum(max_installments) / count(*)) / 10 AS avg_installments
FROM fact_orders
WHERE COLUMNS('items_qty|paid_value') IS NOT NULL
GROUP BY overpaid
