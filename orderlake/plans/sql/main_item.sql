-- uses: silver_order_items, silver_products
SELECT DISTINCT ON (order_id) order_id, order_item_id, seller_id, product_id, category, price
FROM silver_order_items LEFT JOIN silver_products USING (product_id)
ORDER BY price DESC, order_item_id NULLS LAST
