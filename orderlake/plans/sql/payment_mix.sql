-- uses: fact_payments
SELECT
    payment_type,
    count(*) AS payments,
    sum(payment_value)::DECIMAL(22, 2) AS amount,
    amount::DOUBLE / nullif(sum(amount) OVER (), 0) AS amount_share
FROM fact_payments
GROUP BY payment_type
