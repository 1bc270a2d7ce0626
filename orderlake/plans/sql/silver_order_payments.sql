-- uses: read_payments
WITH winners AS (
    SELECT DISTINCT ON (order_id, payment_sequential_read) *
    FROM read_payments
    WHERE order_id IS NOT NULL AND payment_type_read != 'not_defined'
    ORDER BY load_ts DESC, COLUMNS(*) DESC NULLS LAST
)
SELECT
    order_id,
    payment_sequential_read AS payment_sequential,
    payment_type_read AS payment_type,
    if(payment_installments_read >= 1, payment_installments_read, 1) AS installments,
    payment_value_read AS payment_value
FROM winners
