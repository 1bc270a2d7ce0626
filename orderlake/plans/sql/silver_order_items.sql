-- uses: read_items
WITH winners AS (
    SELECT DISTINCT ON (order_id, order_item_id_read) *
    FROM read_items
    WHERE order_id IS NOT NULL AND price_read >= 0
    ORDER BY load_ts DESC, COLUMNS(*) DESC NULLS LAST
)
SELECT
    order_id,
    order_item_id_read AS order_item_id,
    product_id,
    seller_id,
    shipping_limit_date_read AS shipping_limit_ts,
    price_read AS price,
    freight_value_read AS freight_value
FROM winners
