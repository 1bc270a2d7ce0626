-- Raw items, with each typed value also as <column>_read.
SELECT *,
    try_cast(regexp_extract(order_item_id, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS order_item_id_read,
    try_cast(regexp_extract(
        shipping_limit_date, '^\s*(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?)\s*$', 1
    ) AS TIMESTAMP) AS shipping_limit_date_read,
    try_cast(regexp_extract(
        COLUMNS('price|freight_value'), '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1
    ) AS DECIMAL(12, 2)) AS "\0_read"
FROM raw_order_items
