-- uses: read_items, read_payments
WITH valid AS (
    SELECT 'raw_orders' AS table_name, order_id AS id, 0 AS part, load_ts, [*COLUMNS(* EXCLUDE (load_ts))] AS content
    FROM raw_orders
    UNION ALL
    SELECT 'raw_customers', customer_id, 0, load_ts, [*COLUMNS(* EXCLUDE (load_ts))] FROM raw_customers
    UNION ALL
    SELECT 'raw_sellers', seller_id, 0, load_ts, [*COLUMNS(* EXCLUDE (load_ts))] FROM raw_sellers
    UNION ALL
    SELECT 'raw_products', product_id, 0, load_ts, [*COLUMNS(* EXCLUDE (load_ts))] FROM raw_products
    UNION ALL
    SELECT
        'raw_order_items', order_id, order_item_id_read, load_ts,
        [product_id, seller_id, shipping_limit_date, price, freight_value]
    FROM read_items
    WHERE price_read >= 0
    UNION ALL
    SELECT
        'raw_order_payments', order_id, payment_sequential_read, load_ts,
        [payment_type, payment_installments, payment_value]
    FROM read_payments
    WHERE payment_type_read != 'not_defined'
), loads AS (
    SELECT table_name, id, part, load_ts, count(DISTINCT content) AS contents
    FROM valid
    WHERE id IS NOT NULL
    GROUP BY ALL
), per_key AS (
    SELECT table_name, id, part, count(*) AS deliveries, arg_max(contents, load_ts) AS last_contents
    FROM loads
    GROUP BY ALL
), sources AS (
    SELECT 'raw_' || unnest(['orders', 'customers', 'sellers', 'products', 'order_items', 'order_payments'])
        AS table_name
)
SELECT
    table_name,
    count(id) AS valid_keys,
    count(*) FILTER (deliveries > 1) AS redelivered_keys,
    count(*) FILTER (last_contents > 1) AS conflicting_keys
FROM sources LEFT JOIN per_key USING (table_name)
GROUP BY table_name
