-- uses: fact_sales, dim_date, dim_product, dim_seller
SELECT
    year_month,
    category,
    state AS seller_state,
    count(*) AS items_sold,
    count(DISTINCT order_id) AS orders,
    sum(total_value)::DECIMAL(22, 2) AS gmv,
    gmv::DOUBLE / nullif(sum(gmv) OVER (PARTITION BY year_month), 0) AS month_share
FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_id) JOIN dim_seller USING (seller_id)
WHERE order_status NOT IN ('canceled', 'unavailable')
GROUP BY year_month, category, state
