-- uses: dim_date, dim_customer, dim_seller, dim_product
-- uses: fact_sales, fact_orders, fact_payments, kpi_monthly, kpi_sellers
WITH totals (table_name, row_count, amount) AS (
    SELECT 'dim_date', count(*), NULL FROM dim_date
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM dim_customer
    UNION ALL SELECT 'dim_seller', count(*), NULL FROM dim_seller
    UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
    UNION ALL SELECT 'fact_sales', count(*), sum(total_value) FROM fact_sales
    UNION ALL SELECT 'fact_orders', count(*), sum(order_value) FROM fact_orders
    UNION ALL SELECT 'fact_payments', count(*), sum(payment_value) FROM fact_payments
    UNION ALL SELECT 'kpi_monthly', count(*), sum(gmv) FROM kpi_monthly
    UNION ALL SELECT 'kpi_sellers', count(*), sum(gmv) FROM kpi_sellers
)
SELECT table_name, row_count, amount::DECIMAL(22, 2) AS amount FROM totals
