-- uses: dim_customer, dim_seller, dim_product, dim_date, fact_sales, fact_orders
WITH primary_values (constraint_name, value) AS (
    SELECT 'pk_customer', customer_unique_id FROM dim_customer
    UNION ALL SELECT 'pk_seller', seller_id FROM dim_seller
    UNION ALL SELECT 'pk_product', product_id FROM dim_product
    UNION ALL SELECT 'pk_date', date_key::VARCHAR FROM dim_date
), foreign_values (constraint_name, value) AS (
    SELECT 'fk_sales_customer', customer_unique_id FROM fact_sales
    UNION ALL SELECT 'fk_sales_seller', seller_id FROM fact_sales
    UNION ALL SELECT 'fk_sales_product', product_id FROM fact_sales
    UNION ALL SELECT 'fk_sales_date', date_key::VARCHAR FROM fact_sales
    UNION ALL SELECT 'fk_orders_customer', customer_unique_id FROM fact_orders
    UNION ALL SELECT 'fk_orders_date', date_key::VARCHAR FROM fact_orders
), judged AS (
    SELECT *, row_number() OVER (PARTITION BY constraint_name, value) > 1 AS is_wrong FROM primary_values
    UNION ALL
    SELECT *, NOT EXISTS (
        FROM primary_values parent
        WHERE parent.value = child.value
            AND parent.constraint_name = 'pk_' || split_part(child.constraint_name, '_', 3)
    )
    FROM foreign_values child
), declared AS (
    SELECT unnest([
        'pk_customer', 'pk_seller', 'pk_product', 'pk_date',
        'fk_sales_customer', 'fk_sales_seller', 'fk_sales_product', 'fk_sales_date',
        'fk_orders_customer', 'fk_orders_date'
    ]) AS constraint_name
)
SELECT
    constraint_name,
    count(is_wrong) AS checked_rows,
    count(is_wrong) - count(value) AS null_keys,
    count(value) FILTER (is_wrong) AS violations,
    violations = 0 AND (null_keys = 0 OR constraint_name LIKE 'fk%') AS holds
FROM declared LEFT JOIN judged USING (constraint_name)
GROUP BY constraint_name
