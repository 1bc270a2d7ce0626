-- uses: silver_order_items, silver_orders, silver_products, silver_sellers
WITH flagged AS (
    SELECT
        order_id, order_item_id, product_id, seller_id,
        (order_id IN (FROM silver_orders SELECT order_id)) IS NOT TRUE AS missing_order,
        (product_id IN (FROM silver_products SELECT product_id)) IS NOT TRUE AS missing_product,
        (seller_id IN (FROM silver_sellers SELECT seller_id)) IS NOT TRUE AS missing_seller
    FROM silver_order_items
)
SELECT * FROM flagged WHERE missing_order OR missing_product OR missing_seller
