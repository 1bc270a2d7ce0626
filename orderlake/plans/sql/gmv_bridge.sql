-- uses: fact_orders, fact_payments
WITH terms AS (
    SELECT
        sum(order_value) AS gmv,
        coalesce(sum(paid_value) FILTER (items_qty IS NULL), 0) AS paid_without_items,
        coalesce(sum(paid_value - order_value), 0) AS net_overpayment,
        coalesce(sum(order_value) FILTER (paid_value IS NULL), 0) AS unpaid_items,
        (FROM fact_payments SELECT sum(payment_value)) AS total_paid
    FROM fact_orders
), bridged AS (
    SELECT *, abs(gmv + paid_without_items + net_overpayment - unpaid_items - total_paid) AS gap FROM terms
)
SELECT COLUMNS(*)::DECIMAL(22, 2), coalesce(gap < 0.01, false) AS closes FROM bridged
