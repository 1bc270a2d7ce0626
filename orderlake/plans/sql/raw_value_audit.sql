-- uses: read_orders, read_items, read_payments, read_reviews, read_products, read_geolocation
WITH counts AS (
    SELECT
        'raw_orders' AS table_name,
        count(*) AS row_count,
        count(nullif(trim(COLUMNS('.*_(timestamp|at|date)$'), ' '), '')) AS "\0_filled",
        count(COLUMNS('.*_(timestamp|at|date)_read$'))
    FROM read_orders
    UNION ALL BY NAME
    SELECT
        'raw_order_items' AS table_name,
        count(*) AS row_count,
        count(nullif(trim(COLUMNS('^(order_item_id|shipping_limit_date|price|freight_value)$'), ' '), ''))
            AS "\0_filled",
        count(COLUMNS('^(order_item_id|shipping_limit_date|price|freight_value)_read$')),
        count(*) FILTER (price_read < 0) AS price_broken
    FROM read_items
    UNION ALL BY NAME
    SELECT
        'raw_order_payments' AS table_name,
        count(*) AS row_count,
        count(nullif(trim(COLUMNS('payment_(sequential|installments|value)$'), ' '), '')) AS "\0_filled",
        count(COLUMNS('payment_(sequential|installments|value)_read$')),
        count(*) FILTER (payment_installments_read < 1) AS payment_installments_broken
    FROM read_payments
    UNION ALL BY NAME
    SELECT
        'raw_order_reviews' AS table_name,
        count(*) AS row_count,
        count(nullif(trim(COLUMNS('.*_(score|date|timestamp)$'), ' '), '')) AS "\0_filled",
        count(COLUMNS('.*_(score|date|timestamp)_read$')),
        count(*) FILTER (review_score_read NOT BETWEEN 1 AND 5) AS review_score_broken
    FROM read_reviews
    UNION ALL BY NAME
    SELECT
        'raw_products' AS table_name,
        count(*) AS row_count,
        count(nullif(trim(COLUMNS('.*_(lenght|qty|g|cm)$'), ' '), '')) AS "\0_filled",
        count(COLUMNS('.*_(lenght|qty|g|cm)_read$'))
    FROM read_products
    UNION ALL BY NAME
    SELECT
        'raw_geolocation' AS table_name,
        count(*) AS row_count,
        count(nullif(trim(COLUMNS('.*_(lat|lng)$'), ' '), '')) AS "\0_filled",
        count(COLUMNS('.*_(lat|lng)_read$')),
        count(*) FILTER (geolocation_lat_read NOT BETWEEN -34 AND 6) AS geolocation_lat_broken,
        count(*) FILTER (geolocation_lng_read NOT BETWEEN -74 AND -34) AS geolocation_lng_broken
    FROM read_geolocation
), figures AS (
    SELECT table_name, regexp_replace(figure, '_(read|filled|broken)$', '') AS column_name, row_count, figure, amount
    FROM (UNPIVOT counts ON COLUMNS('_(read|filled|broken)$') INTO NAME figure VALUE amount)
)
SELECT
    table_name,
    column_name,
    row_count,
    row_count - max(amount) FILTER (figure LIKE '%_filled') AS missing,
    row_count - missing - max(amount) FILTER (figure LIKE '%_read') AS unreadable,
    coalesce(max(amount) FILTER (figure LIKE '%_broken'), 0) AS out_of_range
FROM figures
GROUP BY table_name, column_name, row_count
