-- uses: silver_orders, silver_customers, silver_sellers, silver_order_items, silver_order_payments
-- uses: silver_order_reviews, silver_products, silver_geolocation
WITH counts (table_name, rows_in, rows_valid, rows_out) AS (
    SELECT 'silver_orders', count(*), count(order_id), (FROM silver_orders SELECT count(*))
    FROM raw_orders
    UNION ALL
    SELECT 'silver_customers', count(*), count(customer_id), (FROM silver_customers SELECT count(*))
    FROM raw_customers
    UNION ALL
    SELECT 'silver_sellers', count(*), count(seller_id), (FROM silver_sellers SELECT count(*))
    FROM raw_sellers
    UNION ALL
    SELECT 'silver_order_items', count(*), count(order_id) FILTER (price_read >= 0),
        (FROM silver_order_items SELECT count(*))
    FROM read_items
    UNION ALL
    SELECT 'silver_order_payments', count(*), count(order_id) FILTER (payment_type_read != 'not_defined'),
        (FROM silver_order_payments SELECT count(*))
    FROM read_payments
    UNION ALL
    SELECT 'silver_order_reviews', count(*), count(order_id) FILTER (review_score_read BETWEEN 1 AND 5),
        (FROM silver_order_reviews SELECT count(*))
    FROM read_reviews
    UNION ALL
    SELECT 'silver_products', count(*), count(product_id), (FROM silver_products SELECT count(*))
    FROM raw_products
    UNION ALL
    SELECT 'silver_geolocation', count(*), count(*) FILTER (is_kept), (FROM silver_geolocation SELECT count(*))
    FROM read_geolocation
)
SELECT table_name, rows_in, rows_in - rows_valid AS rows_rejected, rows_valid - rows_out AS rows_merged, rows_out
FROM counts
