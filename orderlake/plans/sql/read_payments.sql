-- Raw payments, with each typed value also as <column>_read.
SELECT *,
    try_cast(regexp_extract(
        COLUMNS('payment_(sequential|installments)'), '^\s*([+-]?\d+)\s*$', 1
    ) AS INTEGER) AS "\0_read",
    try_cast(regexp_extract(
        payment_value, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1
    ) AS DECIMAL(12, 2)) AS payment_value_read,
    lower(trim(payment_type, ' ')) AS payment_type_read
FROM raw_order_payments
