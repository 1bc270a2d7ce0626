-- uses: silver_orders, silver_order_reviews, silver_order_items
-- uses: orphan_items, geocode_coverage, gmv_reconcile, gmv_bridge
WITH measured (check_name, value) AS (
    SELECT 'orders_not_empty', count(*)::DOUBLE FROM silver_orders
    UNION ALL SELECT 'order_id_unique', count(*) - count(DISTINCT order_id) FROM silver_orders
    UNION ALL SELECT 'one_review_per_order', count(*) - count(DISTINCT order_id) FROM silver_order_reviews
    UNION ALL SELECT 'items_without_order', count(*) FROM orphan_items WHERE missing_order
    UNION ALL SELECT 'items_without_product', count(*) FROM orphan_items WHERE missing_product
    UNION ALL SELECT 'items_without_seller', count(*) FROM orphan_items WHERE missing_seller
    UNION ALL SELECT 'scores_outside_range', count(*)
        FROM silver_order_reviews WHERE review_score NOT IN (1, 2, 3, 4, 5)
    UNION ALL SELECT 'negative_prices', count(*) FROM silver_order_items WHERE price < 0
    UNION ALL SELECT 'pct_customers_geocoded', 100 * sum(geocoded) / sum(addresses) FROM geocode_coverage
        WHERE party = 'customer'
    UNION ALL SELECT 'gmv_difference', abs(gmv_items - gmv_orders) FROM gmv_reconcile
    UNION ALL SELECT 'bridge_gap', gap FROM gmv_bridge
)
SELECT *,
    CASE
        WHEN value IS NULL THEN false
        WHEN check_name = 'orders_not_empty' THEN value > 0
        WHEN check_name = 'pct_customers_geocoded' THEN value >= 99
        WHEN check_name IN ('gmv_difference', 'bridge_gap') THEN value < 0.01
        ELSE value = 0
    END AS passed
FROM measured
